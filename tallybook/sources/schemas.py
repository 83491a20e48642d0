"""Schemas for the input tables and the ledger. All ``*_ts`` columns are in UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_CODE = IntegerType()
_TEXT = StringType()
_MONEY = DecimalType(18, 2)
_DAY = DateType()
_UTC = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BILLING_ORDERS = _build_schema(
    order_identifier=_TEXT,
    subscription_id=_ID,
    order_status=_TEXT,
    order_ts=_UTC,
    price=_MONEY,
    discount=_MONEY,
    total_amt=_MONEY,
    refund_amount=_MONEY,
    refund_ts=_UTC,
    refund_reason=_TEXT,
    refund_ref=_TEXT,
    payment_ref=_TEXT,
    client_platform=_TEXT,
    client_browser=_TEXT,
)

# The nine tables of the billing database.
EXTRACT_TABLES = {
    "plans": _build_schema(
        plan_id=_ID, product=_TEXT, subscription_name=_TEXT, duration=_TEXT
    ),
    "subscriptions": _build_schema(
        subscription_id=_ID,
        user_id=_ID,
        plan_id=_ID,
        created_ts=_UTC,
        paid_till_ts=_UTC,
        end_ts=_UTC,
    ),
    "billing_orders": BILLING_ORDERS,
    "user_accounts": _build_schema(user_id=_ID, email_id=_TEXT),
    "user_credentials": _build_schema(user_id=_ID, full_name=_TEXT),
    "address_links": _build_schema(entity_id=_ID, entity_type=_CODE, address_id=_ID),
    "addresses": _build_schema(address_id=_ID, city=_TEXT, state=_TEXT, zip_code=_TEXT),
    "payment_options": _build_schema(user_id=_ID, customer_ref=_TEXT),
    "contacts": _build_schema(
        user_id=_ID, contact_type=_CODE, contact_value=_TEXT, created_ts=_UTC
    ),
}

# Change data capture (CDC) feeds for orders and subscriptions. Each event carries the row's full after-image.
_CHANGE_METADATA = _build_schema(change_id=_ID, change_ts=_UTC, change_type=_TEXT)
ORDER_CHANGES = StructType([*_CHANGE_METADATA, *BILLING_ORDERS])
SUBSCRIPTION_CHANGES = StructType(
    [
        *_CHANGE_METADATA,
        *_build_schema(delivery_no=_CODE),
        *EXTRACT_TABLES["subscriptions"],
    ]
)

# A ledger exported from a spreadsheet: dates and amounts are strings, and the status column has its legacy name.
SAVED_LEDGER = _build_schema(
    order_identifier=_TEXT,
    order_status=_TEXT,
    user_id=_ID,
    subscription_name=_TEXT,
    duration=_TEXT,
    subscription_amt=_TEXT,
    discount=_TEXT,
    total_amt=_TEXT,
    trial_check=_TEXT,
    subscribed_date=_TEXT,
    paid_till=_TEXT,
    end_date=_TEXT,
    plan_status=_TEXT,
    subscription_id=_ID,
    subscription_type=_TEXT,
)

INPUT_TABLES = {
    **EXTRACT_TABLES,
    "order_changes": ORDER_CHANGES,
    "subscription_changes": SUBSCRIPTION_CHANGES,
    # Routine renewals that have been pruned from the subscription change log.
    "subscription_renewals": _build_schema(
        subscription_id=_ID, renewed_ts=_UTC, paid_till_ts=_UTC
    ),
    "saved_ledger": SAVED_LEDGER,
    "thresholds": _build_schema(row_no=_ID, threshold_key=_TEXT, threshold_value=_TEXT),
}

# The order ledger, with columns in export order.
LEDGER = _build_schema(
    order_identifier=_TEXT,
    order_status=_TEXT,
    user_id=_ID,
    full_name=_TEXT,
    email_id=_TEXT,
    contact_number=_TEXT,
    city=_TEXT,
    state=_TEXT,
    zip_code=_TEXT,
    subscription_name=_TEXT,
    duration=_TEXT,
    plan_segment=_TEXT,
    subscription_amt=_MONEY,
    discount=_MONEY,
    total_amt=_MONEY,
    refund_amount=_MONEY,
    mrr_amount=_MONEY,
    trial_check=_TEXT,
    subscribed_date=_DAY,
    subscribed_time=_TEXT,
    paid_till=_DAY,
    end_date=_DAY,
    curr_status=_TEXT,
    subscription_id=_ID,
    customer_ref=_TEXT,
    payment_ref=_TEXT,
    subscription_type=_TEXT,
    refund_date=_DAY,
    refund_ref=_TEXT,
    refund_reason=_TEXT,
    device_type=_TEXT,
    platform=_TEXT,
)

# PII columns that identify a person or their payments. Excluded from exports by default.
PERSONAL_COLUMNS = (
    "full_name",
    "email_id",
    "contact_number",
    "customer_ref",
    "payment_ref",
    "refund_ref",
)
