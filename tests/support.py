"""Helpers for building small test datasets and comparing results against a DuckDB reference."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.definitions import build_sql_definition
from orderloom.schema import (
    FILE_LINES,
    MONEY,
    NEXT_STAGING,
    STAGING,
    STORED_TABLES,
    Table,
)

INPUT_TABLES = (STAGING, NEXT_STAGING, FILE_LINES, *STORED_TABLES)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(20, 0),
}


def make_arrow_table(table: Table, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts whose missing columns become null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(table.columns, row))
            for row in rows
        ],
        schema,
    )


def make_dataframe(spark: SparkSession, table: Table, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_dataset(data_dir: Path, **rows_by_table) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_row_multiset(result: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    rows = result if isinstance(result, list) else rows_of(result)
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    unexpected = list((actual_rows - expected_rows).items())[:5]
    missing = list((expected_rows - actual_rows).items())[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


class DuckDBReference:
    """A DuckDB copy of a dataset, used to evaluate the SQL definitions and apply successive loads."""

    def __init__(self, data_dir: str) -> None:
        self.db = duckdb.connect()
        for table in INPUT_TABLES:
            self.db.execute(
                f"CREATE TABLE {table.name} AS FROM read_parquet(?)",
                [f"{data_dir}/{table.name}.parquet"],
            )

    def result(self, name: str) -> pa.Table:
        return self.db.sql(build_sql_definition(name)).to_arrow_table()

    def rows(self, sql: str) -> list[tuple]:
        return self.db.sql(sql).fetchall()

    def value(self, sql: str):
        return self.rows(sql)[0][0]

    def keep(self, table_name: str, sql: str) -> None:
        self.db.execute(f"CREATE OR REPLACE TABLE {table_name} AS {sql}")

    def load(self, staging_table: str = STAGING.name) -> None:
        """Load the given staging table and overwrite the four stored tables with the results."""
        self.keep(STAGING.name, f"FROM {staging_table}")
        migrations = (
            "migrate_suppliers",
            "migrate_orders",
            "migrate_lines",
            "migrate_payments",
        )
        for table, definition in reversed(list(zip(STORED_TABLES, migrations))):
            self.keep(table.name, build_sql_definition(definition))
