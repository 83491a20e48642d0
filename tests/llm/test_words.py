import re
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings, strategies

from tallybook.llm import words


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    texts=strategies.lists(strategies.text("ab é.\n"), max_size=6),
    block_bytes=strategies.integers(1, 12),
    order=strategies.integers(1, 3),
)
def test_each_ngram_appears_in_exactly_one_block(texts, block_bytes, order):
    with patch.object(words, "BLOCK_BYTES", block_bytes):
        blocks = list(
            words.iter_word_blocks(
                pa.array(texts, pa.string()), words.ALPHANUMERIC_BYTE_CLASSES, overlap=2
            )
        )
    actual = [
        (
            block.rows[end],
            block.distinct.take(block.codes[end + 1 - order : end + 1]).to_pylist(),
        )
        for block in blocks
        for end in block.ngram_ends(order)
    ]
    tokenized = [re.findall(rb"[^ .\n]+", text.encode()) for text in texts]
    assert actual == [
        (row, tokens[i : i + order])
        for row, tokens in enumerate(tokenized)
        for i in range(len(tokens) - order + 1)
    ]
