"""Helpers for building test tables and comparing job results with reference SQL queries."""

from __future__ import annotations

import importlib
import importlib.util
import inspect
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import product
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from seedline.catalog import JOBS
from seedline.session import build_session
from seedline.sources.schemas import SCHEMAS
from seedline.sources.store import StoredTable


def start_test_session() -> SparkSession:
    """Start a local Spark session tuned for many small queries."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    spark = build_session("local[8]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_shared_data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor. Only tests that call this need ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise LookupError(f"Set TEST_DATA_DIR to the folder that holds {scale}.")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_input_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to an input table stored as a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(query))


def statement_for(job_name: str) -> str | None:
    """Return a job's reference SQL, if any: the constant named after the job in its sibling ``_sql`` module."""
    module_name = JOBS[job_name].__module__ + "_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order, sorting by non-floating-point columns first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


class JobResult(NamedTuple):
    """A completed job run: the job name, its input and output directories, and the rows it returned."""

    job: str
    data_dir: str
    output_dir: Path
    rows: pa.Table

    @property
    def frame(self) -> pd.DataFrame:
        return self.rows.to_pandas()

    def stored(self, spark: SparkSession, table_name: str) -> pd.DataFrame:
        return (
            StoredTable(spark, self.output_dir / table_name)
            .read()
            .toArrow()
            .to_pandas()
        )

    def sql(self, query: str) -> pd.DataFrame:
        return run_sql(query, self.data_dir).to_pandas()


def parametrize_jobs(jobs: str | Iterable[str], *datasets: str) -> pytest.MarkDecorator:
    """Parametrize the ``outcome`` fixture over every combination of job and ``data_dirs`` dataset."""
    cases = list(product([jobs] if isinstance(jobs, str) else jobs, datasets))
    return pytest.mark.parametrize("outcome", cases, indirect=True, ids="-".join)


def run_job(
    spark: SparkSession, job_name: str, data_dir: str, output_dir: Path
) -> JobResult:
    """Run a job by name with its default settings."""
    accepts_output_dir = "output_dir" in inspect.signature(JOBS[job_name]).parameters
    kwargs = {"output_dir": str(output_dir)} if accepts_output_dir else {}
    return JobResult(
        job_name,
        data_dir,
        output_dir,
        JOBS[job_name](spark, data_dir, **kwargs).toArrow(),
    )


@contextmanager
def stopped_before_writing(table: Path) -> Iterator[None]:
    """Inject a failure just before ``table`` is written, and assert that the block raises it."""
    original_write = StoredTable._write_folder

    def write_or_fail(self: StoredTable, *args: object) -> None:
        if self.path == str(table):
            raise RuntimeError("stopped on purpose")
        original_write(self, *args)

    with patch.object(StoredTable, "_write_folder", write_or_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by brute force, as the fraction of positive-negative pairs ranked correctly."""
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)


def mean_log_loss(labels: pd.Series, probabilities: pd.Series | float) -> float:
    return float(
        -np.log(
            np.where(labels == 1, probabilities, 1 - probabilities).clip(1e-7, 1 - 1e-7)
        ).mean()
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
