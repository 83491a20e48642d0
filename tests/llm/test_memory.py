"""Check that one very long text is processed in full within a task's memory budget."""

import sys
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest

from tallybook.llm import language_id, quality, resampling, simhash, toxicity
from tallybook.llm.arrays import unflatten

READERS = {
    "language": lambda texts: language_id._ngram_counts(
        texts, language_id.LanguageIdConfig()
    ),
    "quality": quality.QualityFilter(
        quality.QualityConfig(), np.zeros(1 << 14)
    )._assess,
    "fingerprint": lambda texts: simhash._fingerprint(
        simhash.SimHashSettings(), texts.view(pa.binary())[0].as_py()
    ),
    "importance": resampling.Resampler(
        resampling.ResamplingConfig(), np.ones(10_000, int)
    )._weigh,
    "toxicity": toxicity.FeatureExtractor(
        toxicity.FeatureSettings(), np.arange(1 << 18) % 100, np.ones(100)
    ).values,
}


def added_megabytes(name: str) -> float:
    """Return the increase in peak memory, in MB. Run in a fresh process, since peak RSS never decreases."""
    letters = np.frombuffer(b"etaoins  ", np.uint8)[
        np.random.default_rng(0).integers(9, size=20 << 20, dtype=np.uint8)
    ]
    short_text, long_text = (
        unflatten(letters[:size], np.array([0, size])).view(pa.string())
        for size in (100, len(letters))
    )
    READERS[name](short_text)
    baseline_kb = get_peak_memory_kb()
    READERS[name](long_text)
    return (get_peak_memory_kb() - baseline_kb) / 1024


def get_peak_memory_kb() -> int:
    with open("/proc/self/status") as status:
        return next(int(line.split()[1]) for line in status if line.startswith("VmHWM"))


@pytest.mark.skipif(sys.platform != "linux", reason="the peak is read from /proc")
@pytest.mark.parametrize("name", READERS)
@pytest.mark.side_by_side
def test_20mb_text_increases_peak_memory_by_less_than_200mb(name):
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        assert executor.submit(added_megabytes, name).result() < 200
