"""Streaming ingestion of saved ledger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, sha2, struct, to_json, unhex, when
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tallybook.functions.dates import truncate_to_month
from tallybook.functions.numbers import sum_money
from tallybook.functions.text import parse_amount, parse_date
from tallybook.operators.reshape import union_all
from tallybook.sources.saved_ledger import CONFORMED_SCHEMA, conform_ledger
from tallybook.sources.schemas import SAVED_LEDGER
from tallybook.storage.keyed import KeyedTable
from tallybook.storage.scratch import materialize, temporary_folder
from tallybook.streaming.increments import deduplicate_stream
from tallybook.streaming.job import StreamJob

ACCEPTED = "accepted"


class SavedLedgerStream(StreamJob):
    """Deduplicates rows, writing valid ones to ``ledger`` (typed) and the rest to ``quarantine`` (raw, with a reason).

    A row is quarantined as 'no_order' if it has no order identifier, or as 'bad_date' if its date cannot
    be parsed. Files may overlap, so the state store keeps a SHA-256 ``digest`` of every row seen.
    Both tables are keyed by the digest, which makes replays idempotent, and are compacted as they grow.
    """

    input_schema = SAVED_LEDGER
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, compact_after: int = 20
    ) -> None:
        super().__init__(spark, output_dir)
        digest_field = StructField("digest", BinaryType())
        outcome_field = StructField("outcome", StringType())
        ledger_schema = StructType([*CONFORMED_SCHEMA, digest_field])
        quarantine_schema = StructType([*SAVED_LEDGER, outcome_field, digest_field])
        self.ledger = KeyedTable(
            spark, f"{output_dir}/ledger", ledger_schema, "digest", compact_after
        )
        self.quarantine = KeyedTable(
            spark,
            f"{output_dir}/quarantine",
            quarantine_schema,
            "digest",
            compact_after,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Union the input rows with one marker row per new digest, so that only digests enter the state store."""
        hashed_df = stream_df.withColumn(
            "digest", unhex(sha2(to_json(struct("*")), 256))
        )
        return union_all(
            [
                hashed_df,
                deduplicate_stream(hashed_df.select("digest")).withColumn(
                    "is_new", lit(True)
                ),
            ]
        )

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Upsert new rows. The batch is evaluated exactly once, even on replay, because that updates the state store."""
        outcome = (
            when(col("order_identifier").isNull(), "no_order")
            .when(parse_date(col("subscribed_date")).isNull(), "bad_date")
            .otherwise(ACCEPTED)
        )
        with temporary_folder(self.spark, "ledger-batch") as scratch_dir:
            incoming_df = materialize(batch_df, scratch_dir / "arrived")
            new_digests = incoming_df.filter("is_new").select("digest").hint("merge")
            new_df = (
                incoming_df.filter("is_new IS NULL")
                .distinct()
                .join(new_digests, "digest", "left_semi")
            )
            classified_df = materialize(
                new_df.withColumn("outcome", outcome), scratch_dir / "new"
            )
            is_accepted = col("outcome") == ACCEPTED
            self.ledger.upsert(
                conform_ledger(classified_df.filter(is_accepted), keep=["digest"])
            )
            self.quarantine.upsert(classified_df.filter(~is_accepted))

    def result(self) -> DataFrame:
        """Return row counts and total amounts across both tables, by outcome and order month."""
        accepted_df = self.ledger.read().select(
            lit(ACCEPTED).alias("outcome"), "subscribed_date", "total_amt"
        )
        quarantined_df = self.quarantine.read().select(
            "outcome",
            parse_date(col("subscribed_date")).alias("subscribed_date"),
            parse_amount(col("total_amt")).alias("total_amt"),
        )
        return (
            accepted_df.unionByName(quarantined_df)
            .groupBy(
                "outcome", truncate_to_month("subscribed_date").alias("order_month")
            )
            .agg(
                count("*").alias("row_count"), sum_money("total_amt").alias("total_amt")
            )
        )
