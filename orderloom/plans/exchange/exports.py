"""Export DataFrames to CSV and read the files back for inspection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.keys import union_all
from orderloom.sources.csv_files import read_csv, write_csv
from orderloom.sources.warehouse import Warehouse, replace_files

EXPORT_FOLDER = "exports"


def export_csv(warehouse: Warehouse, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Write one CSV directory per name under ``exports``, overwriting previous exports in one atomic commit.

    Returns the records read back from the files: the export ``name``, the first field as ``row_key``,
    and all fields, pipe-delimited, as ``field_values``.
    """
    writes = (
        replace_files(f"{EXPORT_FOLDER}/{name}", partial(write_csv, df))
        for name, df in dfs.items()
    )
    warehouse.recover().commit(*writes)
    return union_all(
        _read_exported_records(warehouse, name, df.columns) for name, df in dfs.items()
    )


def _read_exported_records(
    warehouse: Warehouse, name: str, columns: Sequence[str]
) -> DataFrame:
    string_schema = ", ".join(f"`{column}` string" for column in columns)
    return read_csv(
        warehouse.spark, warehouse.folder / f"{EXPORT_FOLDER}/{name}", string_schema
    ).select(
        F.lit(name).alias("name"),
        F.col(columns[0]).alias("row_key"),
        F.array_join(F.array(*columns), "|", "").alias("field_values"),
    )
