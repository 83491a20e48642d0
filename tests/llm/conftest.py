import base64
import os
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from tallybook.llm.corpus import MULTILINGUAL_VOCABULARY, TRAINING_VOCABULARY
from tallybook.llm.vocabulary import Vocabulary
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    read_table_rows,
    add_colliding_columns,
)

# The published pre-tokenization regex for the tiktoken rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }


@pytest.fixture(scope="session")
def odd_documents(spark):
    return add_colliding_columns(
        spark.createDataFrame(EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA).coalesce(3)
    ).cache()


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("doc_id < 0")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(TRAINING_VOCABULARY)


@pytest.fixture(scope="session")
def multilingual_vocabulary() -> Vocabulary:
    return Vocabulary.read(MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="session")
def tokenizers_ids():
    """Return a reference encoder (text to token IDs) for the training vocabulary, backed by ``tokenizers``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TRAINING_VOCABULARY)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def tiktoken_ids():
    """Return a reference encoder (text to token IDs) for the multilingual vocabulary, backed by ``tiktoken``."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCABULARY)
        .read_text()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
