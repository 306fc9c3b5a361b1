"""A read-only folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom import schema
from orderloom.schema import StoredTables, Table
from orderloom.session import configure_table_processing
from orderloom.sources.folders import Folder


class Dataset:
    """Reads Parquet tables from ``<table>.parquet`` or ``<table>`` (the warehouse layout) without schema inference."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_table_processing(spark)
        self.folder = Folder(spark, folder)

    def read(self, table: Table) -> DataFrame:
        name = table.name if self.folder.exists(table.name) else f"{table.name}.parquet"
        return (
            self.spark.read.schema(table.ddl)
            .parquet(self.folder / name)
            .selectExpr(*table.columns)
        )

    def stored(self, tables: tuple[Table, ...] = schema.STORED_TABLES) -> StoredTables:
        return StoredTables(
            *(
                self.read(table) if table in tables else None
                for table in schema.STORED_TABLES
            )
        )

    @property
    def staging(self) -> DataFrame:
        return self.read(schema.STAGING)

    @property
    def next_staging(self) -> DataFrame:
        return self.read(schema.NEXT_STAGING)

    @property
    def suppliers(self) -> DataFrame:
        return self.read(schema.SUPPLIERS)

    @property
    def orders(self) -> DataFrame:
        return self.read(schema.ORDERS)

    @property
    def lines(self) -> DataFrame:
        return self.read(schema.LINES)

    @property
    def payments(self) -> DataFrame:
        return self.read(schema.PAYMENTS)
