from contextlib import ExitStack
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tallybook.llm import queries, tasks
from tallybook.llm.tasks import session_setting
from tests.support import find_unused_work_folders

ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_setting_is_restored_when_last_overlapping_context_exits(spark):
    original_value = spark.conf.get(ARROW_BATCH_SIZE_SETTING)
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(session_setting(spark, ARROW_BATCH_SIZE_SETTING, "7"))
        second_stack.enter_context(
            session_setting(spark, ARROW_BATCH_SIZE_SETTING, "7")
        )
        first_stack.close()
        assert spark.conf.get(ARROW_BATCH_SIZE_SETTING) == "7"
    assert spark.conf.get(ARROW_BATCH_SIZE_SETTING) == original_value


@pytest.mark.parametrize(
    "name",
    [
        "url_verdicts",
        "chat_perspectives",
        "nearest_embeddings",
        "near_duplicate_groups",
    ],
)
@pytest.mark.side_by_side
def test_query_cleans_up_unused_intermediate_tables(spark, small_extract, name):
    assert (
        find_unused_work_folders(lambda: getattr(queries, name)(spark, small_extract))
        == []
    )


def test_worker_releases_unused_arrow_memory_after_task(spark, monkeypatch):
    events = []
    for pool in ("default_memory_pool", "system_memory_pool"):
        monkeypatch.setattr(
            pa,
            pool,
            lambda: SimpleNamespace(release_unused=lambda: events.append("released")),
        )
    stub_df = SimpleNamespace(
        sparkSession=spark, mapInArrow=lambda task, schema: task(["first", "last"])
    )
    for batch in tasks.map_batches(stub_df, iter, "id long"):
        events.append(batch)
    assert events == ["first", "last", "released", "released"]
