"""Build one profile per user.

Every table with multiple rows per user is aggregated before it is joined, so user details never fan out
orders and a user with millions of rows does not skew the joins.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, struct

from tallybook.operators.joins import find_hot_keys, lookup
from tallybook.operators.sequences import first_per_key
from tallybook.sources.extract import Extract

# Billing database codes: the ``contact_type`` for phones and the ``entity_type`` for users.
PHONE_CONTACT = 1
USER_ENTITY = 3

ADDRESS_COLUMNS = ("city", "state", "zip_code")
CONTACT_COLUMNS = ("full_name", "email_id", "contact_number")
LEDGER_PROFILE_COLUMNS = (*CONTACT_COLUMNS, *ADDRESS_COLUMNS, "customer_ref")


def filter_phone_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.filter(col("contact_type") == PHONE_CONTACT)


def latest_phones(contacts: DataFrame) -> DataFrame:
    """Return each user's latest phone number, ignoring null timestamps and breaking ties by the greatest value."""
    latest_phone = F.max(
        struct("created_ts", col("contact_value").alias("contact_number"))
    )
    dated_phones = filter_phone_contacts(contacts).filter(col("created_ts").isNotNull())
    per_user = dated_phones.groupBy("user_id").agg(latest_phone.alias("newest"))
    return per_user.select("user_id", "newest.contact_number", "newest.created_ts")


def user_address_links(address_links: DataFrame) -> DataFrame:
    """Filter address links to users, since other entity types reuse the same IDs."""
    return address_links.filter(col("entity_type") == USER_ENTITY).withColumnRenamed(
        "entity_id", "user_id"
    )


def first_addresses(address_links: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each user's first address. Many users may share an address, so the join handles hot keys."""
    first_links = _min_per_user(user_address_links(address_links), "address_id")
    find_hot_addresses = partial(find_hot_keys, address_links, "address_id")
    return lookup(
        first_links,
        addresses,
        "address_id",
        "left",
        spread_by=["user_id"],
        hot_keys=find_hot_addresses,
    )


def user_profiles(
    extract: Extract, columns: tuple[str, ...] = LEDGER_PROFILE_COLUMNS
) -> DataFrame:
    """Return one row per account with ``user_id`` and ``columns``, reading only the tables they require."""
    detail_dfs = []
    if "full_name" in columns:
        detail_dfs.append(_min_per_user(extract["user_credentials"], "full_name"))
    if "customer_ref" in columns:
        detail_dfs.append(_min_per_user(extract["payment_options"], "customer_ref"))
    if "contact_number" in columns:
        detail_dfs.append(latest_phones(extract["contacts"]))
    if not {"address_id", *ADDRESS_COLUMNS}.isdisjoint(columns):
        detail_dfs.append(
            first_addresses(extract["address_links"], extract["addresses"])
        )

    profiles = extract["user_accounts"]
    for detail_df in detail_dfs:
        profiles = profiles.join(detail_df, "user_id", "left")
    return profiles.select("user_id", *columns)


def contacts_in_ledger(ledger: DataFrame) -> DataFrame:
    """Return each user's ``CONTACT_COLUMNS`` from their latest order where at least one is non-null."""
    with_contact = ledger.filter(isnotnull("user_id")).dropna(
        "all", subset=list(CONTACT_COLUMNS)
    )
    versions = with_contact.groupBy("user_id", *CONTACT_COLUMNS).agg(
        F.max("subscribed_date").alias("last_used")
    )
    return first_per_key(
        versions, ["user_id"], list(map(desc, ("last_used", *CONTACT_COLUMNS)))
    ).drop("last_used")


def _min_per_user(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy("user_id").agg(F.min(column).alias(column))
