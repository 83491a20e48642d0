import base64
import sys
from hashlib import sha256

import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit
from tokenizers.pre_tokenizers import ByteLevel

from tallybook.llm import bpe, queries
from tallybook.llm.arrays import unflatten
from tallybook.llm.merges import BUCKET_WIDTHS
from tallybook.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.llm.support import EDGE_CASE_DOCUMENTS, pack_ids, generate_text, unpacked
from tests.support import assert_same_rows

# Characters that exercise the boundaries between branches of the pre-tokenization regex.
EDGE_CASE_CHARS = " \n\t\r\x1c\x85\xa0\u2003\u3000'stlred.,aZé×я1²!€🙂"
TEXTS = strategies.lists(
    strategies.text(EDGE_CASE_CHARS)
    | strategies.text(strategies.characters(codec="utf-8"))
)


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    return list(
        map(
            unpacked,
            unflatten(*vocabulary.encode(pa.array(texts, pa.string()))).to_pylist(),
        )
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizers(
    vocabulary, tokenizers_ids, multilingual_vocabulary, tiktoken_ids, texts
):
    assert encode_texts(vocabulary, texts) == list(map(tokenizers_ids, texts))
    assert encode_texts(multilingual_vocabulary, texts) == list(
        map(tiktoken_ids, texts)
    )


def test_all_code_points_split_like_reference_tokenizers(
    vocabulary, tokenizers_ids, multilingual_vocabulary, tiktoken_ids
):
    """Test each assigned character next to a letter, a digit, a space and a contraction.

    Unassigned and private-use code points are tested as one concatenated string.
    """
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    samples = [
        f"a{char}'s {char}1" for char in regex.findall(r"[^\p{Cn}\p{Co}]", all_chars)
    ]
    texts = [
        "\n".join(samples[start : start + 1000])
        for start in range(0, len(samples), 1000)
    ]
    assert encode_texts(vocabulary, texts) == list(map(tokenizers_ids, texts))
    assert encode_texts(multilingual_vocabulary, texts) == list(
        map(tiktoken_ids, texts)
    )

    unassigned_chars = "".join(regex.findall(r"[\p{Cn}\p{Co}]+", all_chars))
    assert (
        len(SPLIT_PATTERN.findall(unassigned_chars))
        == len(ByteLevel().pre_tokenize_str(unassigned_chars))
        == 1
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_class_encoding = tiktoken.Encoding(
        "own", pat_str=r"[\p{L}\p{N}\s]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    assert char_class_encoding.encode_ordinary(unassigned_chars) == []


def test_pretokens_at_bucket_width_boundaries(multilingual_vocabulary, tiktoken_ids):
    runs = [generate_text(0, 200).replace(" ", ""), "a" * 300, "=" * 300, "0" * 300]
    texts = [
        run[: width + offset]
        for run in runs
        for width in BUCKET_WIDTHS
        for offset in (-1, 0, 1)
    ]
    assert encode_texts(multilingual_vocabulary, texts) == list(
        map(tiktoken_ids, texts)
    )


def test_ties_merge_leftmost_pair_and_exact_tokens_skip_merging(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz"]
    lines = (
        f"{base64.b64encode(token).decode()} {rank}\n"
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "tiny.tiktoken").write_text("".join(lines))
    tiny_vocabulary = Vocabulary.read("tiny.tiktoken", str(tmp_path))
    assert encode_texts(tiny_vocabulary, ["aaa", "xyz", "xyzz"]) == [
        [256, ord("a")],
        [257],
        list(b"xyzz"),
    ]


def test_corpus_encode_decode_round_trip(spark, corpus_dir, corpus_texts, tiktoken_ids):
    def compute_digests(text: str) -> tuple:
        ids = tiktoken_ids(text)
        return (
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text or "")) for doc_id, text in corpus_texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


def test_handles_edge_case_rows_and_empty_input(
    odd_documents, no_documents, multilingual_vocabulary, tiktoken_ids
):
    encoded_df = odd_documents.select(
        bpe.encode("text", multilingual_vocabulary).alias("ids")
    )
    rows = encoded_df.select(
        bpe.unpack_token_ids("ids"), bpe.decode("ids", multilingual_vocabulary)
    ).collect()
    assert rows == [
        (tiktoken_ids(text), (text or "").encode())
        for _, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert (
        no_documents.select(bpe.round_trip("text", multilingual_vocabulary)).collect()
        == []
    )


def test_handles_unknown_ids_and_invalid_utf8(spark, vocabulary):
    # The token IDs and the text are deliberately corrupted.
    unknown_ids = lit(pack_ids([2**32 - 1, 64, vocabulary.size]))
    invalid_utf8 = lit(b"a\xff").cast("string")
    columns = [
        bpe.decode(ids, vocabulary)
        for ids in (unknown_ids, lit(None), bpe.encode(invalid_utf8, vocabulary))
    ]
    assert spark.range(1).select(*columns).first() == (b"a", b"", "a\ufffd".encode())
