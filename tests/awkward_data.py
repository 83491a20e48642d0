"""A small extract crowded with the cases that are rare in real data. Every value is made up for the tests.

Times cluster on period edges and clock changes and often tie. One subscription holds a third of the
orders, and one user a third of the subscriptions.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import utc

PLANS = [
    ("core", "Free", "Monthly"),
    ("core", "Lite", "Monthly"),
    ("core", "Lite", "Yearly"),
    ("core", "Unlimited", "Monthly"),
    ("core", "Unlimited", "Yearly"),
    ("core", "Free", "Yearly"),
    ("core", "Lite", "Quarterly"),
    ("core", "Business", "Two-YEAR"),
    ("core ", "Lite", "Monthly"),
    ("other", "Lite", "Yearly"),
]
DAYS = [
    *(
        "2019-02-01",
        "2020-12-31",
        "2022-12-20",
        "2023-01-31",
        "2024-02-29",
        "2025-02-01",
        "2025-05-31",
    ),
    *(
        "2025-06-01",
        "2025-06-30",
        "2025-07-01",
        "2025-11-02",
        "2025-12-31",
        "2026-01-01",
        "2026-02-28",
    ),
    *(
        "2026-03-01",
        "2026-03-02",
        "2026-03-08",
        "2026-04-30",
        "2026-05-01",
        "2026-05-17",
        "2026-05-18",
    ),
    *(
        "2026-05-31",
        "2026-06-01",
        "2026-06-11",
        "2026-06-12",
        "2026-06-16",
        "2026-06-17",
        "2026-06-18",
    ),
    *(
        "2026-06-30",
        "2026-07-02",
        "2026-07-03",
        "2026-07-08",
        "2026-07-19",
        "2026-07-20",
    ),
]
NOTES = [
    *(
        "",
        " padded ",
        'a "quoted", note',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "return\r\nand\rfeed",
    ),
    *("#hash", "返金 🙁", "null"),
]
CLIENTS = [
    None,
    "iPhone",
    "iPhone App",
    "my iPad Air",
    "Android",
    "Android App",
    "iphone",
]
NUM_USERS = 60
NUM_SUBSCRIPTIONS = 400


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    orders = [_generate_order(rng, f"o{i}") for i in range(1500)]
    return {
        "plans": [
            {
                "plan_id": plan_id,
                "product": product,
                "subscription_name": name,
                "duration": duration,
            }
            for plan_id, (product, name, duration) in enumerate(PLANS)
        ],
        "subscriptions": [
            _generate_subscription(rng, i) for i in range(NUM_SUBSCRIPTIONS)
        ],
        "billing_orders": orders,
        "order_changes": _generate_order_changes(rng, orders),
        "saved_ledger": _add_duplicates(
            rng, [_generate_saved_ledger_row(rng) for _ in range(900)]
        ),
        "thresholds": [
            {"row_no": 1, "threshold_key": " churn_rate_bad", "threshold_value": ".5 "},
            {"row_no": 2, "threshold_key": "churn_rate_bad", "threshold_value": "1e-1"},
            {"row_no": 3, "threshold_key": "free_conv_warn", "threshold_value": "0"},
            {"row_no": 4, "threshold_key": None, "threshold_value": None},
        ],
        **_generate_user_tables(rng),
        "subscription_changes": _add_duplicates(
            rng, [_generate_subscription_change(rng, i) for i in range(1500)]
        ),
        "subscription_renewals": _add_duplicates(
            rng, [_generate_renewal(rng) for _ in range(900)]
        ),
    }


def _random_skewed_key(rng: random.Random, num_keys: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _random_timestamp(rng: random.Random, days: list[str] = DAYS) -> datetime:
    seconds_since_midnight = rng.choice([0, 0, 0.25, 0.75, 5400, 8100, 43200, 86399.5])
    return utc(f"{rng.choice(days)} 00:00") + timedelta(seconds=seconds_since_midnight)


def _get_order_days(subscription_id: int) -> list[str]:
    """Return a subscription's order dates: a few adjacent entries of ``DAYS``, or all of them for the hot key."""
    return (
        DAYS
        if subscription_id == 1
        else DAYS[subscription_id % 28 :][: 1 + subscription_id % 5]
    )


def _generate_subscription(rng: random.Random, subscription_id: int) -> dict:
    return {
        "subscription_id": subscription_id,
        "user_id": _random_skewed_key(rng, NUM_USERS),
        "plan_id": (
            1
            if subscription_id == 1
            else rng.choice([*range(len(PLANS) + 1), *range(5), *range(5)])
        ),
        "created_ts": _random_timestamp(rng, _get_order_days(subscription_id)),
        "paid_till_ts": rng.choice(
            [
                None,
                _random_timestamp(rng),
                _random_timestamp(rng, DAYS[-14:]),
                _random_timestamp(rng, DAYS[-14:]),
            ]
        ),
        "end_ts": rng.choice(
            [
                None,
                None,
                None,
                _random_timestamp(rng),
                _random_timestamp(rng, DAYS[-14:]),
                utc("2099-01-01"),
            ]
        ),
    }


def _generate_order(rng: random.Random, order_id: str) -> dict:
    subscription_id = _random_skewed_key(rng, NUM_SUBSCRIPTIONS + 5)
    price = Decimal(rng.choice(["0.00", "4.99", "9.99", "99.90", "0.06"]))
    discount = rng.choice([Decimal(0), price])
    has_test_marker = subscription_id != 1 and rng.random() < 0.02
    return {
        "order_identifier": order_id,
        "subscription_id": subscription_id,
        "order_status": rng.choice(
            [
                *["Confirmed", "Completed"] * 6,
                "Cancelled",
                "Refund",
                "Failed",
                "confirmed",
            ]
        ),
        "order_ts": _random_timestamp(rng, _get_order_days(subscription_id)),
        "price": price,
        "discount": discount,
        "total_amt": (
            price - discount
            if rng.random() < 0.9
            else Decimal(rng.choice(["-4.99", "0.00", "1.50"]))
        ),
        "refund_amount": rng.choice(
            [None, None, None, Decimal(0), Decimal("-1.00"), price]
        ),
        "refund_ts": rng.choice([None, _random_timestamp(rng)]),
        "refund_reason": rng.choice(
            ["the LaTESt version", "test"] if has_test_marker else [None, *NOTES]
        ),
        "refund_ref": rng.choice([None, "r-1"]),
        "payment_ref": rng.choice([None, "", "p-1"]),
        "client_platform": rng.choice(CLIENTS),
        "client_browser": rng.choice([None, "", "App", "App", "app", "Safari"]),
    }


def _generate_order_changes(rng: random.Random, orders: list[dict]) -> list[dict]:
    """Generate CDC events for a small set of orders, including subscription reassignments and re-inserts after deletes."""
    target_orders = rng.sample(orders, 120) + [
        _generate_order(rng, f"n{i}") for i in range(60)
    ]
    changes = []
    for change_id in range(400):
        target_order = rng.choice(target_orders)
        regenerated_order = _generate_order(rng, target_order["order_identifier"])
        after_image = (
            regenerated_order
            if rng.random() < 0.4
            else {**target_order, "order_status": regenerated_order["order_status"]}
        )
        change_type = rng.choice(["insert", "update", "update", "delete", "Delete"])
        changes.append(
            {
                "change_id": change_id,
                "change_ts": _random_timestamp(rng),
                "change_type": change_type,
                **after_image,
            }
        )
    return _add_duplicates(rng, changes)


def _generate_subscription_change(rng: random.Random, change_id: int) -> dict:
    """Generate a CDC event in which any field may change in either direction.

    Some events tie with the extract timestamp, and some reference unknown subscriptions.
    """
    return {
        "change_id": change_id,
        "change_ts": (
            _random_timestamp(rng) if change_id % 50 else datetime(2026, 6, 18, 19)
        ),
        "change_type": rng.choice(["insert", *["update"] * 5, "delete", "Delete"]),
        "delivery_no": 1,
        **_generate_subscription(rng, _random_skewed_key(rng, NUM_SUBSCRIPTIONS + 5)),
    }


def _generate_renewal(rng: random.Random) -> dict:
    """Generate a renewal. Some fall exactly on a daily report's extract timestamp."""
    return {
        "subscription_id": _random_skewed_key(rng, NUM_SUBSCRIPTIONS + 5),
        "renewed_ts": rng.choice(
            [
                _random_timestamp(rng),
                _random_timestamp(rng),
                _random_timestamp(rng),
                datetime(2026, 5, 18, 11),
            ]
        ),
        "paid_till_ts": rng.choice(
            [None, _random_timestamp(rng), _random_timestamp(rng, DAYS[-14:])]
        ),
    }


def _generate_saved_ledger_row(rng: random.Random) -> dict:
    def random_date_string(days: list[str]) -> str | None:
        day = datetime.fromisoformat(rng.choice(days))
        parseable_dates = [
            f"{day:%Y-%m-%d}",
            f" {day:%Y-%m-%d} ",
            f"{day:%Y-%m-%d} 23:59:59",
            f"{day:%m/%d/%Y}",
        ]
        return rng.choice(
            [*parseable_dates * 6, None, "n/a", "2025-02-30", "31/12/2025"]
        )

    def random_amount_string() -> str | None:
        return rng.choice(
            [
                "4.99",
                " 99.90 ",
                "0",
                "1.005",
                "-2.5",
                "+3",
                "$5.49",
                "5,49",
                "NaN",
                "1e3",
                None,
            ]
        )

    return {
        "order_identifier": rng.choice(
            [None, *(f"s{rng.randrange(300)}" for _ in range(9))]
        ),
        "order_status": rng.choice([*["Confirmed", "Completed"] * 5, "Refund", None]),
        "user_id": rng.choice([None, *range(NUM_USERS)]),
        "subscription_name": rng.choice(
            [*["Free", "Lite", "Unlimited", " Lite ", " Free"] * 3, "LITE", None]
        ),
        "duration": rng.choice(
            [*["Monthly", "Yearly", " Monthly"] * 4, "YEARLY", None]
        ),
        "subscription_amt": random_amount_string(),
        "discount": random_amount_string(),
        "total_amt": random_amount_string(),
        "trial_check": rng.choice(["FREE", "PAID", "PAID", "TRIAL", None]),
        "subscribed_date": random_date_string(DAYS),
        "paid_till": random_date_string(DAYS),
        "end_date": rng.choice([None, None, random_date_string(DAYS)]),
        "plan_status": rng.choice(["Active", "In-Active", "In-Active", None]),
        "subscription_id": _random_skewed_key(rng, 200),
        "subscription_type": rng.choice(["Trial", "New Subscription", "Renewal", None]),
    }


def _generate_user_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_rows(make_row) -> list[dict]:
        return _add_duplicates(
            rng, [make_row(rng.randrange(NUM_USERS)) for _ in range(70)]
        )

    def random_low_cardinality_value() -> str:
        numbers = [
            f"{rng.randrange(9)}{rng.choice(['', ' '])}{rng.randrange(9)}"
            for _ in range(8)
        ]
        return rng.choice(["", " ", *numbers])

    return {
        "user_accounts": [
            {"user_id": user_id, "email_id": f" U{user_id}@example.com"}
            for user_id in range(NUM_USERS)
            if user_id % 9
        ],
        "user_credentials": generate_rows(
            lambda user_id: {
                "user_id": user_id,
                "full_name": rng.choice([None, *"aZÉ😀ﬁ", ""]),
            }
        ),
        "address_links": generate_rows(
            lambda user_id: {
                "entity_id": user_id,
                "entity_type": rng.choice([3, 3, 2]),
                "address_id": _random_skewed_key(rng, 25),
            }
        ),
        "addresses": [
            {
                "address_id": address_id,
                "city": rng.choice([None, *NOTES]),
                "state": "XX",
                "zip_code": f"00{address_id}",
            }
            for address_id in range(1, 20)
        ],
        "payment_options": generate_rows(
            lambda user_id: {
                "user_id": user_id,
                "customer_ref": rng.choice([None, random_low_cardinality_value()]),
            }
        ),
        "contacts": generate_rows(
            lambda user_id: {
                "user_id": user_id,
                "contact_type": rng.choice([1, 1, 2]),
                "contact_value": random_low_cardinality_value(),
                "created_ts": rng.choice([None, utc("2025-01-01"), utc("2025-01-02")]),
            }
        ),
    }
