"""Helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, dtype: str
) -> list:
    """Evaluate ``expression`` over a column ``x`` containing ``values``."""
    df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def run_sql(query: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``tables_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal as multisets, tolerating float error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, tables_dir: str) -> None:
    """Assert that ``df`` has the query's columns (in order) and rows, comparing timestamps in UTC."""
    columns, expected = run_sql(query, tables_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    actual = [
        tuple(map(_to_naive_utc, row.values())) for row in df.toArrow().to_pylist()
    ]
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_all_steps(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    job_description, plans = uuid.uuid4().hex, []
    spark.sparkContext.setJobDescription(job_description)
    try:
        with settings(spark, {"spark.sql.ui.explainMode": "simple"}):
            yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty()
    executions = status_store.executionsList().iterator()
    while executions.hasNext():
        if (execution := executions.next()).description() == job_description:
            plans.append(execution.physicalPlanDescription())
    assert plans, "the block ran no query"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping(owner: object, step: str, after_calls: int = 0) -> Iterator[None]:
    """Patch ``owner.step`` to fail after ``after_calls`` calls and expect the block to raise that error."""
    original_step = getattr(owner, step)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise RuntimeError("stopped on purpose")
        return original_step(*args, **kwargs)

    with patch.object(owner, step, inject_failure):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def _to_naive_utc(value: object) -> object:
    if isinstance(value, datetime):
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
