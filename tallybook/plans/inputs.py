"""Input sources for the daily job: an extract directory, the database tables, or a stored or queried ledger.

Each input yields, in stages, the intermediate tables that back its ``Books``. The job writes each stage before
requesting the next, and reuses outputs completed by an interrupted run. All inputs provide ``user_profiles``
for the rosters.
"""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Generator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, spark_partition_id, when

from tallybook.functions import billing
from tallybook.ledger.books import (
    Books,
    LedgerBooks,
    StagedBooks,
    StagedLedgerBooks,
    open_books,
)
from tallybook.ledger.bucketed import BucketedBooks, open_ledger
from tallybook.ledger.profiles import contacts_in_ledger, user_profiles
from tallybook.ledger.totals import PLAN_COLUMNS, daily_totals
from tallybook.periods import DEFAULT_REPORT_DATE, Calendar
from tallybook.plans.stores import copy_source_tables
from tallybook.rules import Rules
from tallybook.sources.database import DatabaseSettings, read_database
from tallybook.sources.extract import Extract
from tallybook.sources.saved_ledger import conform_ledger, require_access_dates
from tallybook.sources.schemas import EXTRACT_TABLES
from tallybook.storage.formats import write_parquet
from tallybook.storage.paths import StoragePath
from tallybook.storage.publishing import Run

log = logging.getLogger(__name__)

FETCH_SUMMARY = "fetch_summary"


def _write_compressed(rows: DataFrame, folder: str) -> None:
    """Write Parquet with zstd. Every run's tables are retained, including a full ledger, so size matters more than speed."""
    write_parquet(rows, folder, compression="zstd")


@dataclass(frozen=True)
class TableOutput:
    """A single-table output, with separate compute and save steps so the job can observe metrics during the write."""

    compute: Callable[[], DataFrame]
    save: Callable[[DataFrame, str], None] = _write_compressed


# Outputs keyed by name. A non-table output is a function that writes to a new directory.
Stage = Mapping[str, TableOutput | Callable[[str], None]]


def make_table_output(compute: Callable[..., DataFrame], *args: object) -> TableOutput:
    return TableOutput(partial(compute, *args))


class ReportInput(ABC):
    @abstractmethod
    def check(self, spark: SparkSession, rules: Rules) -> None:
        """Raise if the input is missing or invalid. No rows are fetched and nothing is written."""

    @abstractmethod
    def fingerprint(self, spark: SparkSession) -> object:
        """Return a value that changes whenever the input does, used to decide whether earlier outputs can be reused."""

    @abstractmethod
    def stages(
        self, run: Run, calendar: Calendar, rules: Rules
    ) -> Generator[Stage, None, Books]:
        """Yield the stages of intermediate tables, and return the ``Books`` backed by them."""


@dataclass(frozen=True)
class ExtractInput(ReportInput):
    """A directory containing the nine source tables."""

    data_dir: str

    def check(self, spark: SparkSession, rules: Rules) -> None:
        Extract(spark, self.data_dir).validate()

    def fingerprint(self, spark: SparkSession) -> object:
        return Extract(spark, self.data_dir).fingerprint()

    def stages(
        self, run: Run, calendar: Calendar, rules: Rules
    ) -> Generator[Stage, None, Books]:
        source_books = open_books(run.spark, self.data_dir, calendar.today, rules)
        yield {
            "user_profiles": make_table_output(
                user_profiles, Extract(run.spark, self.data_dir)
            ),
            "subscription_facts": make_table_output(lambda: source_books.subscriptions),
        }
        yield {
            "ledger": make_table_output(
                source_books.ledger_with_profiles, run.table("user_profiles")
            )
        }
        ledger_df = run.table("ledger")
        yield {
            "daily_totals": make_table_output(
                daily_totals,
                ledger_df.filter(billing.is_in_scope(rules)),
                rules,
                PLAN_COLUMNS,
            )
        }
        return StagedBooks(
            source_books,
            run.table("subscription_facts"),
            run.table("daily_totals"),
            ledger_df,
        )


@dataclass(frozen=True)
class DatabaseInput(ReportInput):
    """The billing database. Every attempt does a full reload, since there is no way to detect changes."""

    database: DatabaseSettings

    def check(self, spark: SparkSession, rules: Rules) -> None:
        for table in EXTRACT_TABLES:
            self.database.table_query(table)

    def fingerprint(self, spark: SparkSession) -> object:
        return uuid.uuid4()

    def stages(
        self, run: Run, calendar: Calendar, rules: Rules
    ) -> Generator[Stage, None, Books]:
        yield {"extract": partial(self.extract, run.spark)}
        return (
            yield from ExtractInput(run.path("extract")).stages(run, calendar, rules)
        )

    def extract(self, spark: SparkSession, folder: str) -> None:
        copy_source_tables(spark, self.database, folder)


@dataclass(frozen=True)
class LedgerInput(ReportInput):
    """A stored ledger table or a saved ledger file. Fields missing from it are left empty in the outputs."""

    path: str
    file_format: str = "parquet"

    def check(self, spark: SparkSession, rules: Rules) -> None:
        open_ledger(
            spark, self.path, Calendar(DEFAULT_REPORT_DATE), rules, self.file_format
        )

    def fingerprint(self, spark: SparkSession) -> object:
        return self, StoragePath(spark, self.path).stamp()

    def stages(
        self, run: Run, calendar: Calendar, rules: Rules
    ) -> Generator[Stage, None, Books]:
        return _ledger_stages(
            run, open_ledger(run.spark, self.path, calendar, rules, self.file_format)
        )


@dataclass(frozen=True)
class LedgerSqlInput(ReportInput):
    """A ledger queried from the database using its ``sql_file``. Every attempt does a full reload.

    The query can be changed without a release. ``mrr_amount`` and ``plan_segment`` are derived if it omits them.
    """

    database: DatabaseSettings

    def check(self, spark: SparkSession, rules: Rules) -> None:
        self.database.query()

    def fingerprint(self, spark: SparkSession) -> object:
        return uuid.uuid4()

    def stages(
        self, run: Run, calendar: Calendar, rules: Rules
    ) -> Generator[Stage, None, Books]:
        raw_df = read_database(run.spark, self.database)
        if rules.use_access_dates:
            require_access_dates(raw_df, self.database.sql_file)
        yield {
            "fetched": make_table_output(
                raw_df.withColumn, "fetch_part", spark_partition_id()
            )
        }
        yield {
            FETCH_SUMMARY: make_table_output(_build_fetch_summary, run.table("fetched"))
        }
        log.info(
            "fetched %d rows of %d users; the largest part has %d",
            *run.table(FETCH_SUMMARY).first(),
        )
        ledger_df = conform_ledger(run.table("fetched"), null_amounts=True)
        return (yield from _ledger_stages(run, LedgerBooks(ledger_df, calendar, rules)))


def _ledger_stages(
    run: Run, source_books: LedgerBooks
) -> Generator[Stage, None, Books]:
    yield {"ledger": make_table_output(lambda: source_books.ledger)}
    books = LedgerBooks(run.table("ledger"), source_books.calendar, source_books.rules)
    subscription_books = (
        source_books if isinstance(source_books, BucketedBooks) else books
    )
    yield {
        "user_profiles": make_table_output(contacts_in_ledger, books.ledger),
        "subscription_facts": make_table_output(
            lambda: subscription_books.subscriptions
        ),
        "access_spells": make_table_output(lambda: subscription_books.spells),
        "daily_totals": make_table_output(lambda: books.totals(by_plan=True)),
    }
    return StagedLedgerBooks(
        books, *map(run.table, ("subscription_facts", "access_spells", "daily_totals"))
    )


def _build_fetch_summary(fetched: DataFrame) -> DataFrame:
    counts_df = fetched.groupingSets(
        [["fetch_part"], ["user_id"]], "fetch_part", "user_id"
    ).count()
    partition_row_count = when(isnotnull("fetch_part"), col("count"))
    return counts_df.agg(
        F.sum(partition_row_count).alias("fetched_rows"),
        count("user_id").alias("fetched_users"),
        F.max(partition_row_count).alias("largest_part"),
    ).fillna(0)
