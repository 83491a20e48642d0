"""Subscription analytics on Spark: an order ledger, and the revenue, churn and conversion reports built on it."""

from tallybook.ledger.books import (
    Books,
    LedgerBooks,
    SourceBooks,
    open_books,
    open_saved_books,
)
from tallybook.periods import Calendar
from tallybook.rules import Rules
from tallybook.storage.scratch import work_scope

__all__ = [
    "Books",
    "Calendar",
    "LedgerBooks",
    "Rules",
    "SourceBooks",
    "open_books",
    "open_saved_books",
    "work_scope",
]
