import csv
import json
import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType, StructType

from tallybook.operators.pruning import pushdown_isin
from tallybook.storage import formats, scratch
from tallybook.storage.keyed import DELETED_COLUMN, KeyedTable
from tallybook.storage.publishing import ConcurrentRunError, Publisher
from tallybook.storage.tables import Table
from tests.awkward_data import NOTES
from tests.support import assert_same_rows

SCHEMA = StructType().add("id", LongType()).add("note", StringType())


def notes(spark, start: int, end: int, note: str):
    return spark.range(start, end, numPartitions=1).withColumn("note", lit(note))


def test_table_replace_append_and_clear(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    assert (table.read().columns, table.read().count()) == (["id", "note"], 0)
    table.replace(notes(spark, 0, 3, "old"))
    table.replace(table.read().filter("id = 1"))
    table.append(notes(spark, 5, 6, "new"), tag="batch-1")
    assert_same_rows(table.read(), [(1, "old"), (5, "new")])
    assert table.has("batch-1") and not table.has("batch-10")
    table.clear()
    assert table.read().count() == 0


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(notes(spark, 0, 1, "kept"))
    with pytest.raises(RuntimeError), table.new_version(tag="lost") as folder:
        notes(spark, 1, 2, "lost").write.parquet(folder)
        raise RuntimeError("stopped before the commit")
    assert not table.has("lost")
    table.append(notes(spark, 2, 3, "later"))
    assert_same_rows(table.read(), [(0, "kept"), (2, "later")])


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path):
    Table(spark, str(tmp_path), SCHEMA).replace(notes(spark, 0, 1, "earlier run"))
    table = Table(spark, str(tmp_path), SCHEMA)
    for row_id in range(4):
        table.replace(notes(spark, row_id, row_id + 1, "this run"))
    assert [Path(folder).name for folder in table.superseded()] == [
        "00000001-full",
        "00000004-full",
    ]
    assert_same_rows(table.read(), [(3, "this run")])


@pytest.mark.parametrize(
    ("fold_after", "untouched", "rewritten"),
    [(20, 0, False), (1, 0, True), (1, 100, False)],
    ids=str,
)
def test_upsert_keeps_latest_row_per_key(
    spark, tmp_path, fold_after, untouched, rewritten
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "id", fold_after)
    table.replace(notes(spark, -untouched, 4, "first"))
    table.upsert(notes(spark, 2, 6, "second"))
    table.upsert(notes(spark, 1, 4, "gone").withColumn(DELETED_COLUMN, lit(True)))
    table.upsert(notes(spark, 3, 5, "back"))
    unchanged_rows = [(row_id, "first") for row_id in range(-untouched, 1)]
    assert_same_rows(
        table.read(), [*unchanged_rows, (3, "back"), (4, "back"), (5, "second")]
    )
    assert table.read_with_deleted().count() == untouched + 6
    assert (tmp_path / "00000002-full").exists() == rewritten

    table.replace(notes(spark, 3, 4, "reloaded"))
    assert_same_rows(table.read(), [(3, "reloaded")])


def test_sorted_table_lookup_reads_one_page_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "id", order_by=["id"])
    keys = range(0, 500_000, 20_000)
    table.replace(notes(spark, 0, 500_000, "any").repartition(4))
    matches_df = table.read().filter(pushdown_isin("id", keys))
    assert_same_rows(matches_df, [(key, "any") for key in keys])
    scan = matches_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2100 * len(keys)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        *filter(None, NOTES),
        '"',
        '""',
        "\n",
        "\r",
        " ",
        "a\0b",
        "﻿mark",
        "x" * 100_000,
        "id,note",
    ]
    rows = list(enumerate([*texts, None]))
    formats.write_csv(
        spark.createDataFrame(rows, SCHEMA).coalesce(1), str(tmp_path / "out")
    )
    assert_same_rows(formats.read_csv(spark, str(tmp_path / "out"), SCHEMA), rows)
    with next(tmp_path.glob("out/*.csv")).open(newline="", encoding="utf-8") as file:
        assert [record["note"] for record in csv.DictReader(file)] == [*texts, ""]


def test_json_writes_nan_and_infinity_as_null(spark, tmp_path):
    values = [(float("nan"),), (float("-inf"),), (None,), (0.5,)]
    formats.write_json(
        spark.createDataFrame(values, "rate double").coalesce(1), str(tmp_path / "out")
    )
    lines = next(tmp_path.glob("out/*.json")).read_text().splitlines()
    assert [json.loads(line)["rate"] for line in lines] == [None, None, None, 0.5]


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    with scratch.temporary_folder(spark, "test") as folder:
        assert str(folder).startswith(spark.conf.get("spark.checkpoint.dir"))
        assert (
            scratch.materialize(notes(spark, 0, 2, "x"), folder / "rows").count() == 2
        )
    assert not folder.exists()


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_local_session_without_checkpoint_dir_reuses_one_temp_folder(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        str(scratch.get_shared_folder(session))
        == str(scratch.get_shared_folder(session))
        == str(*tmp_path.iterdir())
    )


def write_marker(folder: str) -> None:
    os.makedirs(folder)


def test_active_run_renews_its_lease(spark, tmp_path):
    publisher = Publisher(spark, str(tmp_path), lease_seconds=2)
    with publisher.run("inputs"):
        time.sleep(2.5)
        with pytest.raises(ConcurrentRunError), publisher.run("inputs"):
            pass


def test_restart_waits_for_stale_lease_to_expire(spark, tmp_path):
    (tmp_path / "_leases").mkdir()
    (tmp_path / "_leases" / "00000001").touch()
    publisher = Publisher(spark, str(tmp_path), lease_seconds=1)
    with publisher.run("inputs") as run:
        run.output("report", write_marker)
    assert list(publisher.current()) == ["report"]


def test_run_does_not_publish_after_losing_lease(spark, tmp_path):
    publisher = Publisher(spark, str(tmp_path))
    with pytest.raises(ConcurrentRunError, match="lost its lease"), publisher.run(
        "old"
    ) as stalled_run:
        stalled_run.output("report", write_marker)
        os.utime(tmp_path / "_leases" / "00000001", (0, 0))
        with publisher.run("new") as new_run:
            new_run.output("report", write_marker)
    assert publisher.current() == {"report": f"{tmp_path}/run-00000002/report"}


@pytest.mark.parametrize(("inputs", "written_by"), [("same", 1), ("changed", 2)])
def test_retry_reuses_completed_outputs_only_for_same_inputs(
    spark, tmp_path, inputs, written_by
):
    publisher = Publisher(spark, str(tmp_path))
    with pytest.raises(RuntimeError), publisher.run("same") as run:
        run.output("report", write_marker)
        raise RuntimeError("stopped")
    assert publisher.current() == {}
    with publisher.run(inputs) as run:
        run.output("report", write_marker)
    assert publisher.current() == {"report": f"{tmp_path}/run-{written_by:08d}/report"}
    assert publisher.superseded() == (
        [] if written_by == 1 else [f"{tmp_path}/run-00000001"]
    )
