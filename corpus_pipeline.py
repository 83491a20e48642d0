"""From raw documents to packed training sequences: language, quality, near duplicates, packing.

Usage: ``python corpus_pipeline.py CORPUS OUTPUT``. Each stage is checkpointed to Parquet and read back by the
next, so an executor failure recomputes at most part of one stage, and an interrupted run resumes after its last
completed stage. Every stage processes texts of any length without truncation and returns empty output for empty
input. The filtering stages return retained rows unchanged, including any extra columns, regardless of their names.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybook.llm import corpus, language_id, packing, shards, simhash
from tallybook.session import build_session
from tallybook.storage.paths import StoragePath
from tallybook.storage.publishing import Publisher
from tallybook.storage.scratch import new_work_folder, work_scope

log = logging.getLogger(__name__)

SHARDS_DIR = "training_shards"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, examples: DataFrame | None = None
) -> DataFrame:
    """Drop documents that are null, contain no letters, or do not match any trained language.

    The language identifier is trained on ``examples``, which defaults to the documents that have a ``lang``.
    Duplicate rows are kept or dropped together. Without training data, log a warning and keep every document
    that contains a letter.
    """
    language_identifier = language_id.fit(docs if examples is None else examples)
    if language_identifier.is_untrained:
        log.warning(
            "no document is labelled with a language, so only those without a letter are dropped"
        )
        return docs.filter(language_id.has_letter("text"))
    return docs.filter(~language_identifier.identify("text")["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or dissimilar to those labelled good in ``sf_dir``.

    The score threshold is inclusive, and duplicate rows are kept or dropped together. Documents with a null id are
    treated as unlabelled. If no document is labelled good, only the length and repetition rules apply.
    """
    quality_filter = corpus.fit_quality_filter(
        docs, corpus.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(quality_filter.assess("text")["kept"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    A null id is kept only if its group has no non-null id, and identical rows are reduced to one. Null and empty
    texts are treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its 16-bit ``token_ids`` and position in a 2048-token sequence.

    Only documents longer than a sequence are split, and a null or empty document yields just the separator token.
    Duplicate rows are packed separately. Chunks of equal length are placed in id order, nulls first. Extra columns
    are dropped.
    """
    return corpus.pack_corpus(docs, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    languages: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Args:
        output: Directory in which to publish each stage's result, plus the sequences as shuffled binary shards
            under ``SHARDS_DIR``. If omitted, stage results go to a scratch directory and no shards are written.
        languages: Path to a Parquet table of ``text`` and ``lang`` used to train the language identifier.

    Raises:
        ValueError: If there are documents but no labelled text to train the language identifier on.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    stages = dict(STAGES)
    examples = spark.read.parquet(languages) if languages else docs
    if examples.filter("lang IS NOT NULL").isEmpty() and not docs.isEmpty():
        raise ValueError(
            "no document is labelled with a language; give a table of labelled texts as 'languages'"
        )
    stages["language_id"] = partial(stages["language_id"], examples=examples)

    input_paths = filter(
        None, [f"{sf_dir}/documents.parquet", f"{sf_dir}/labels.parquet", languages]
    )
    fingerprint = repr(
        [(path, StoragePath(spark, path).stamp()) for path in input_paths]
    )
    with Publisher(spark, output or new_work_folder(spark, "corpus-pipeline")).run(
        fingerprint
    ) as job:
        for name, apply_stage in stages.items():
            job.output(
                name, partial(_write_stage, partial(apply_stage, spark, docs, sf_dir))
            )
            docs = job.table(name)
        if output:
            job.output(SHARDS_DIR, partial(_write_shards, docs))
    return docs


def _write_stage(compute: Callable[[], DataFrame], folder: str) -> None:
    with work_scope():
        compute().write.parquet(folder)


def _write_shards(pieces: DataFrame, folder: str) -> None:
    shards.write_shards(
        packing.assemble_sequences(pieces).sortWithinPartitions("sequence_id"),
        folder,
        corpus.SHARD_LAYOUT,
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result and the shards"
    )
    parser.add_argument(
        "--languages",
        help="a Parquet table of text and lang, for a corpus without languages",
    )
    arguments = parser.parse_args()
    session = build_session()
    run(session, arguments.corpus, arguments.output, arguments.languages)
    print(Publisher(session, arguments.output).current()[SHARDS_DIR])
