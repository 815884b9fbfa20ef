"""Test helpers for configuring Spark sessions and inspecting results and query plans."""

import re
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    collected = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_size(df: DataFrame) -> int:
    sizes = df.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    return max(row["count"] for row in sizes.collect())


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the plans of all queries and writes run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    start_ms = time.time() * 1000
    yield plans
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList().reverseIterator()
    while (
        executions.hasNext()
        and (execution := executions.next()).submissionTime() >= start_ms
    ):
        plans.append(execution.physicalPlanDescription())


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in a formatted plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
