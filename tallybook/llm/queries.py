"""Queries that apply each operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from tallybook.llm import (
    bpe,
    chat,
    corpus,
    language_id,
    lm_scoring,
    resampling,
    search,
    shards,
    simhash,
    url_filter,
)
from tallybook.llm.corpus import (
    MULTILINGUAL_VOCABULARY,
    TRAINING_VOCABULARY,
    read_table,
)
from tallybook.llm.frames import with_struct_fields
from tallybook.llm.url_filter import ALLOW, BLOCK, UrlRule
from tallybook.llm.vocabulary import Vocabulary
from tallybook.storage.scratch import new_work_folder

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. URLs that match a rule are the training data for a tree model that classifies the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rule_results = url_filter.apply_rules(pages, URL_RULES, key="page_id")
    return url_filter.classify_unmatched_urls(
        rule_results, url_filter.fit(rule_results, key="page_id"), key="page_id"
    ).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    documents = _read_texts(spark, data_dir).withColumn("held_out", _fold_index(7) == 2)
    return lm_scoring.score_documents(
        documents, Vocabulary.read(MULTILINGUAL_VOCABULARY), ~col("held_out")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document with a model trained on four of five folds."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_index(5) == 0
    )
    identifier = language_id.fit(documents.filter(~col("held_out")))
    return identifier.label(documents).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document, marking as kept those that pass the rules and resemble the trusted set."""
    documents = _read_texts(spark, data_dir)
    return (
        corpus.fit_quality_filter(documents, read_table(spark, data_dir, "labels"))
        .label(documents)
        .drop("text")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    encoded = with_struct_fields(
        _read_texts(spark, data_dir),
        bpe.round_trip("text", Vocabulary.read(MULTILINGUAL_VOCABULARY)),
    )
    return encoded.select(
        "doc_id",
        bpe.count_token_ids("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and return each piece's sequence and offset."""
    return corpus.pack_corpus(_read_texts(spark, data_dir))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary shards in a work folder, then read them back as one row per slot."""
    vocabulary = Vocabulary.read(TRAINING_VOCABULARY)
    folder = new_work_folder(spark, "training-shards")
    end_id = vocabulary.size
    layout = shards.ShardLayout(
        pad_id=end_id, id_type=vocabulary.narrowest_type(extra_ids=1).str
    )
    shards.write_shards(
        shards.concatenate_documents(
            _read_texts(spark, data_dir), vocabulary, end_id, layout
        ),
        folder,
        layout,
    )
    slots = shards.read_shards(spark, folder).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return slots.select(
        "slot",
        "shard",
        "byte_offset",
        "sequence_number",
        "n_tokens",
        "ids_crc32",
        "doc_ids",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each speaker as the assistant, with digests of its ids and loss mask."""
    turns = read_table(spark, data_dir, "conversations")
    examples = chat.rotate_perspectives(turns, Vocabulary.read(TRAINING_VOCABULARY))
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "mask_sha256": sha2("loss_mask", 256),
    }
    return examples.withColumns(digests).drop("token_ids", "loss_mask")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", search.quantize("embedding", 64)
    )
    return search.top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, 20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its similarity to the benchmark texts, and rank the sampled 5%."""
    documents = _read_texts(spark, data_dir)
    return resampling.fit(read_table(spark, data_dir, "benchmark"), documents).rank(
        documents
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on four of five folds."""
    documents = _read_texts(spark, data_dir)
    held_out = _fold_index(5) == 0
    model = corpus.fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.label(documents.withColumn("held_out", held_out)).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
