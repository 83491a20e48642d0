"""Ledger constants and the business rules that can be configured per deployment."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, replace
from pathlib import Path


class PaymentClass:
    """Values of ``trial_check``: whether an order generated revenue."""

    FREE = "FREE"
    PAID = "PAID"
    TRIAL = "TRIAL"


class OrderType:
    """Values of ``subscription_type``: an order's stage in the subscription lifecycle."""

    TRIAL = "Trial"
    NEW = "New Subscription"
    RENEWAL = "Renewal"


class Status:
    """Values of ``curr_status``."""

    ACTIVE = "Active"
    INACTIVE = "In-Active"


class Scope:
    """The reason a ledger row is excluded from the KPIs, or ``CLEAN`` if it is included."""

    QA = "qa"
    UNTRACKED = "untracked"
    UNSETTLED = "unsettled"
    CLEAN = "clean"


FREE_PLAN = "Free"
FREE_SEGMENT = "Free Monthly"
OVERALL_SEGMENT = "Overall"


@dataclass(frozen=True)
class Rules:
    """Business rules that define the KPI scope and the reporting time zone.

    Attributes:
        time_zone: Time zone that defines calendar days in all reports. Source timestamps are UTC.
        product: The product to report on, or None for all products.
        paid_plans: Names of the paid plans that are tracked.
        billing_cycles: Billing cycles tracked for those plans.
        tracked_only: Whether to exclude plans outside ``segments`` from the KPIs.
        qa_marker: Text in a refund reason that marks a whole subscription as a QA account,
            or None to keep such subscriptions.
        settled_statuses: Order statuses that count as a completed sale.
        cancelled_statuses: Order statuses that count as a cancellation.
        default_trial_days: Assumed trial length when the end date is missing.
        max_trial_days_left: Trials with more days remaining are treated as data errors, not open trials.
        use_access_dates: False for ledgers without usable ``paid_till`` and ``end_date``;
            activity and churn are then derived from the stored status.
    """

    time_zone: str = "America/Los_Angeles"
    product: str | None = "core"
    paid_plans: tuple[str, ...] = ("Lite", "Unlimited")
    billing_cycles: tuple[str, ...] = ("Monthly", "Yearly")
    tracked_only: bool = True
    qa_marker: str | None = "test"
    settled_statuses: tuple[str, ...] = ("Confirmed", "Completed")
    cancelled_statuses: tuple[str, ...] = ("Cancelled", "Refund")
    default_trial_days: int = 7
    max_trial_days_left: int = 31
    use_access_dates: bool = True

    @classmethod
    def from_file(cls, path: str) -> Rules:
        """Load rules from a TOML file, using the defaults for missing keys."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := overrides.keys() - {field.name for field in fields(cls)}:
            raise ValueError(
                f"unknown rules in {path}: {', '.join(sorted(unknown_keys))}"
            )
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )

    @property
    def paid_segments(self) -> tuple[str, ...]:
        return tuple(
            f"{plan} {cycle}"
            for plan in self.paid_plans
            for cycle in self.billing_cycles
        )

    @property
    def segments(self) -> tuple[str, ...]:
        """The tracked plan segments, in display order."""
        return (FREE_SEGMENT, *self.paid_segments)

    def unfiltered(self) -> Rules:
        """Return a copy with the product, QA and segment filters disabled."""
        return replace(self, product=None, tracked_only=False, qa_marker=None)


DEFAULT_RULES = Rules()
