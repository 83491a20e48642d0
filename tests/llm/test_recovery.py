"""Check that results are unchanged when a task fails partway through and is retried, as after executor loss."""

from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from functools import wraps
from itertools import islice
from multiprocessing import get_context
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tallybook.llm import corpus, queries, repair
from tallybook.session import STARTUP_SETTINGS
from tests.support import assert_same_rows


def conversations_repaired_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.repair_conversations(
        corpus.read_table(spark, data_dir, "conversations"), max_turns=4
    ).report()


JOBS = [
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.training_shards,
    queries.chat_perspectives,
    queries.importance_ranks,
    queries.toxicity_scores,
    conversations_repaired_in_parts,
]


def run_jobs(spark: SparkSession, data_dir: str) -> list[list[tuple]]:
    def collect_rows(job) -> list[tuple]:
        rows = job(spark, data_dir).collect()
        return [
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in rows
        ]

    with ThreadPoolExecutor(len(JOBS)) as executor:
        return list(executor.map(collect_rows, JOBS))


def fail_first_attempt(transform):
    """Wrap ``transform`` so that each task's first attempt yields one batch and then raises."""

    @wraps(transform)
    def wrapper(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from islice(transform(batches), 1)
            raise RuntimeError("this failure is made up for the test")
        yield from transform(batches)

    return wrapper


def results_with_failures(data_dir: str, shared_folder: str) -> list[list[tuple]]:
    """Run all jobs with injected task failures. Needs its own process, since the retry limit is fixed at Spark startup."""
    spark_conf = {
        **STARTUP_SETTINGS,
        "spark.checkpoint.dir": shared_folder,
        "spark.sql.shuffle.partitions": "2",
    }
    map_in_arrow = DataFrame.mapInArrow
    arrow_udf = F.arrow_udf
    with (
        SparkSession.builder.master("local[4,2]")
        .config(map=spark_conf)
        .getOrCreate() as spark,
        patch.object(
            DataFrame,
            "mapInArrow",
            lambda df, func, schema: map_in_arrow(df, fail_first_attempt(func), schema),
        ),
        patch.object(
            F,
            "arrow_udf",
            lambda func, return_type: arrow_udf(fail_first_attempt(func), return_type),
        ),
    ):
        spark.sparkContext.setLogLevel("OFF")
        return run_jobs(spark, data_dir)


def test_results_are_unchanged_after_task_retries(spark, small_extract, tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        future = executor.submit(results_with_failures, small_extract, str(tmp_path))
        for expected, actual in zip(
            run_jobs(spark, small_extract), future.result(), strict=True
        ):
            assert_same_rows(actual, expected)
    assert list(
        tmp_path.glob("training-shards-*/.shard-*")
    ), "no shard was left half written, so no task failed"
