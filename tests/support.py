"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.schema import TABLE_SCHEMAS


@contextmanager
def settings_of(spark: SparkSession, changes: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def interrupted(owner: object, step: str, after_it: bool = False):
    """Simulate a crash at the first call to ``step`` (just after it if ``after_it``) and expect the block to raise."""
    original_step = getattr(owner, step)

    def inject_failure(*args, **kwargs):
        if after_it:
            original_step(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, step, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def make_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or an input table name. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Build a Spark DataFrame from the same inputs as ``make_arrow_table``."""
    ddl = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(ddl)
    )


def append_to_table(
    data_dir: Path, table_name: str, rows: pa.Table | Iterable[dict]
) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def load(data_dir: str, table_name: str) -> pa.Table:
    """Read an input table from Parquet as an Arrow table."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def copy_with_replaced_tables(
    source_dir: str, data_dir: Path, **overrides: pa.Table | Iterable[dict]
) -> str:
    """Copy the input tables to ``data_dir``, replacing those in ``overrides``, and return its path."""
    for name in TABLE_SCHEMAS:
        append_to_table(
            data_dir,
            name,
            overrides[name] if name in overrides else load(source_dir, name),
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir`` and any extra tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{file_pattern}')"
                )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order that tolerates floating-point rounding errors."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_keys, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal regardless of order, comparing doubles to ten significant digits."""

    def values_match(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-10, abs_tol=1e-12
            )
        return (
            type(actual_value) is type(expected_value)
            and actual_value == expected_value
        )

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def pairwise_auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    """Compute the exact ROC AUC by comparing all pairs of rows."""
    labels = np.asarray(labels, float)
    scores = np.asarray(scores, float)
    concordance = (np.sign(scores[:, None] - scores[None, :]) + 1) / 2
    return float(
        labels @ concordance @ (1 - labels) / (labels.sum() * (1 - labels).sum())
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
