"""Atomically publish a set of outputs from a job that can be interrupted and resumed.

::

    reports/
        run-00000007/<output>/        written by run 7, which was interrupted
        run-00000007/_done/<output>   completion marker containing the input fingerprint
        run-00000007/_totals/<output> totals computed while writing the output
        run-00000008/<output>/        the remaining outputs, written by run 8
        run-00000008/manifest.json    maps each output to its directory, whichever run wrote it
        _published/00000008           commit marker; readers use the manifest of the highest-numbered one
        _rejected/00000006            prevents reuse of run 6's outputs
        _leases/00000008              renewed while run 8 is active; 00000008.ended marks its release

Outputs are never overwritten or deleted, so readers always see a complete, consistent set.
"""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallybook.storage.paths import StoragePath

log = logging.getLogger(__name__)

DEFAULT_LEASE_SECONDS = 60.0
RENEWALS_PER_LEASE = 20

_LEASES_DIR = "_leases"
_ENDED_SUFFIX = ".ended"
_PUBLISHED_DIR = "_published"
_DONE_DIR = "_done"
_TOTALS_DIR = "_totals"
_REJECTED_DIR = "_rejected"
_MANIFEST_FILE = "manifest.json"


class ConcurrentRunError(RuntimeError):
    """Raised when another run holds the lease on the output directory."""


class Publisher:
    """Publishes runs to an output directory, using a lease to allow only one writer at a time.

    If a run is killed, its lease expires after ``lease_seconds``; the next run waits until then.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lease_seconds: float = DEFAULT_LEASE_SECONDS,
    ) -> None:
        self.folder = StoragePath(spark, folder)
        self._lease_seconds = lease_seconds
        self._renewal_seconds = lease_seconds / RENEWALS_PER_LEASE

    def current(self) -> dict[str, str]:
        """Return the path of each output of the latest published run, or an empty dict if there is none."""
        run_number = _get_max_entry_number(self.folder / _PUBLISHED_DIR)
        if not run_number:
            return {}
        manifest = json.loads(
            (self.folder / _format_run_name(run_number) / _MANIFEST_FILE).read_text()
        )
        return {
            name: str(self.folder / relative_path)
            for name, relative_path in manifest.items()
        }

    def published_runs(self) -> list[int]:
        """Return the numbers of all published runs."""
        return [
            int(name)
            for name in (self.folder / _PUBLISHED_DIR).names()
            if name.isdigit()
        ]

    def superseded(self) -> list[str]:
        """Return the directories of earlier runs that hold no current output, for cleanup by a retention policy."""
        referenced_dirs = {path.rpartition("/")[0] for path in self.current().values()}
        latest_run_name = _format_run_name(
            _get_max_entry_number(self.folder / _PUBLISHED_DIR)
        )
        earlier_dirs = (
            str(self.folder / name)
            for name in self.folder.names()
            if _format_run_name(0) < name < latest_run_name
        )
        return [run_dir for run_dir in earlier_dirs if run_dir not in referenced_dirs]

    @contextmanager
    def run(self, fingerprint: str) -> Iterator[Run]:
        """Acquire the lease for a new run, and publish its outputs if the ``with`` block succeeds.

        Raises:
            ConcurrentRunError: If an active run holds the lease (raised before anything is written), or if this
                run loses its lease before publishing.
        """
        with self._lease() as run_number:
            run = Run(self.folder, run_number, fingerprint)
            yield run
            if _get_max_entry_number(self.folder / _LEASES_DIR) != run_number:
                raise ConcurrentRunError(
                    f"run {run_number} lost its lease on {self.folder} to a later run"
                )
            (self.folder / _format_run_name(run_number) / _MANIFEST_FILE).write_text(
                json.dumps(run.outputs, indent=2, sort_keys=True)
            )
            (self.folder / _PUBLISHED_DIR / f"{run_number:08d}").write_text()

    @contextmanager
    def _lease(self) -> Iterator[int]:
        leases_dir = self.folder / _LEASES_DIR
        last_run_number = _get_max_entry_number(leases_dir)
        lease_file = leases_dir / f"{last_run_number + 1:08d}"
        if (
            last_run_number and self._is_live(last_run_number)
        ) or not lease_file.create_exclusively():
            raise ConcurrentRunError(f"another run is writing to {self.folder}")

        stop_event = threading.Event()
        heartbeat = threading.Thread(
            target=self._keep_fresh, args=(lease_file, stop_event), daemon=True
        )
        heartbeat.start()
        try:
            yield last_run_number + 1
        finally:
            stop_event.set()
            heartbeat.join()
            (leases_dir / f"{last_run_number + 1:08d}{_ENDED_SUFFIX}").write_text()

    def _is_live(self, number: int) -> bool:
        """Check whether a run is active. An unexpired lease may belong to a crashed run, so wait for a heartbeat."""
        lease_file, ended_marker = (
            self.folder / _LEASES_DIR / f"{number:08d}{suffix}"
            for suffix in ("", _ENDED_SUFFIX)
        )
        if ended_marker.exists():
            return False
        renewed_at = lease_file.modified_at()
        while time.time() - renewed_at < self._lease_seconds:
            time.sleep(self._renewal_seconds / 2)
            if ended_marker.exists() or lease_file.modified_at() != renewed_at:
                return True
        return False

    def _keep_fresh(self, lease_file: StoragePath, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._renewal_seconds):
            try:
                lease_file.write_text()
            except Exception:
                log.warning(
                    "could not renew the lease %s; trying again shortly",
                    lease_file,
                    exc_info=True,
                )


class Run:
    """The outputs of one run, including those reused from unpublished runs with the same input fingerprint."""

    def __init__(self, folder: StoragePath, number: int, fingerprint: str) -> None:
        self.spark = folder.spark
        self.number = number
        self.outputs: dict[str, str] = {}
        self._tables: dict[str, DataFrame] = {}
        self._folder = folder
        self._name = _format_run_name(number)
        self._fingerprint = fingerprint
        last_finished = max(
            _get_max_entry_number(folder / marker_dir)
            for marker_dir in (_PUBLISHED_DIR, _REJECTED_DIR)
        )
        unpublished_runs = map(_format_run_name, range(last_finished + 1, number))
        self._reusable = {
            output: f"{run_name}/{output}"
            for run_name in unpublished_runs
            for output in (folder / run_name / _DONE_DIR).names()
            if (folder / run_name / _DONE_DIR / output).read_text() == fingerprint
        }

    def output(
        self, name: str, write_fn: Callable[[str], Mapping[str, Decimal] | None]
    ) -> str:
        """Write an output with ``write_fn``, unless an interrupted run already completed it, and return its path.

        ``write_fn`` receives a new directory to write to and may return totals to store with the output.
        """
        relative_path = self._reusable.get(name)
        start_time = time.monotonic()
        if relative_path is None:
            relative_path = f"{self._name}/{name}"
            if totals := write_fn(str(self._folder / relative_path)):
                (self._folder / self._name / _TOTALS_DIR / name).write_text(
                    json.dumps(totals, default=str)
                )
            (self._folder / self._name / _DONE_DIR / name).write_text(self._fingerprint)
        log.info(
            "%s is in %s after %.1f s",
            name,
            relative_path,
            time.monotonic() - start_time,
        )
        self.outputs[name] = relative_path
        return self.path(name)

    def totals(self, name: str) -> dict[str, Decimal]:
        """Return the totals that ``write_fn`` reported for a completed output, whichever run wrote it."""
        totals_file = (
            self._folder / self.outputs[name].partition("/")[0] / _TOTALS_DIR / name
        )
        return {
            measure: Decimal(total)
            for measure, total in json.loads(totals_file.read_text()).items()
        }

    def reject(self) -> None:
        """Mark the outputs as invalid so that later runs do not reuse them."""
        (self._folder / _REJECTED_DIR / f"{self.number:08d}").write_text()

    def path(self, name: str) -> str:
        return str(self._folder / self.outputs[name])

    def table(self, name: str) -> DataFrame:
        """Read a completed Parquet output. The DataFrame is memoized, so file listing and schema inference run once."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self.path(name))
        return self._tables[name]


def _format_run_name(number: int) -> str:
    return f"run-{number:08d}"


def _get_max_entry_number(folder: StoragePath) -> int:
    return max((int(name) for name in folder.names() if name.isdigit()), default=0)
