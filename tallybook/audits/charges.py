"""Duplicate payment detection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hour,
    minute,
    second,
    struct,
    to_date,
    to_json,
    xxhash64,
)

from tallybook.functions import billing
from tallybook.functions.dates import local_date
from tallybook.ledger.books import SourceBooks
from tallybook.operators.joins import lookup
from tallybook.storage.scratch import stage


def duplicate_charges(books: SourceBooks) -> DataFrame:
    """Return duplicate clean payments and the amount by which each overstates cash.

    Payments are duplicates if they match on subscription, amount, client and timestamp truncated to the second.
    The one with the smallest identifier is the original and is excluded. Nearly all payments are unique, so they
    are first counted by hash, and only those that share a hash are compared field by field.
    """
    timestamp_parts = (
        extract_part("order_ts") for extract_part in (to_date, hour, minute, second)
    )
    dedup_key = struct(
        "subscription_id",
        "total_amt",
        "client_platform",
        "client_browser",
        *timestamp_parts,
    )
    charges = books.source_orders.filter(
        billing.is_settled(books.rules) & billing.is_charged()
    )
    charges = charges.withColumn("hashed", xxhash64(dedup_key))
    lookup_join = partial(lookup, spread_by=["order_identifier"])

    duplicate_hashes = stage(
        charges.groupBy("hashed").count().filter("count > 1").select("hashed"),
        "shared-hashes",
    )
    candidates = lookup_join(
        charges,
        duplicate_hashes,
        "hashed",
        "left_semi",
        max_table_rows=duplicate_hashes.count(),
    ).select(
        "order_identifier",
        "subscription_id",
        "order_ts",
        "total_amt",
        to_json(dedup_key).alias("submission"),
    )
    candidates = stage(candidates, "suspected-charges")
    duplicate_groups = (
        candidates.groupBy("submission")
        .agg(
            F.min("order_identifier").alias("original_identifier"),
            count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    duplicates = lookup_join(candidates, duplicate_groups, "submission")
    payers = books.subscriptions.filter("ever_paid").select(
        "subscription_id", "user_id"
    )
    return books.joins.by_subscription(
        duplicates.filter("order_identifier != original_identifier"), payers
    ).select(
        "order_identifier",
        "original_identifier",
        "subscription_id",
        "user_id",
        local_date("order_ts", books.rules.time_zone).alias("subscribed_date"),
        "group_size",
        col("total_amt").alias("overstated_cash"),
    )
