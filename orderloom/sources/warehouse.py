"""A warehouse of plain Parquet tables with multi-table commits.

Every table is a folder with one ``load=<id>`` partition per write, readable by any Parquet reader.
Spark first writes all new data to a staging folder, and only then is it renamed into place::

    <table>/load=<id>/    table partitions
    _incoming/            in-progress writes; a failure here leaves the tables unchanged
    _pending/<id>         manifest of the renames needed to publish a fully written load
    _done/<id>            the same manifest, once the renames are complete
    _replaced/<id>/       data superseded by a load, archived so that it can be restored

Only one writer may run at a time, and the file system must support atomic folder renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.keys import semi_join, anti_join
from orderloom.schema import REPORT_TABLES, STORED_TABLES, StoredTables, Table
from orderloom.session import configure_table_processing, run_concurrently
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import Folder
from orderloom.sources.scratch import new_scratch_path

LOAD_COLUMN = "load"


@dataclass(frozen=True)
class Write:
    """A pending write to one warehouse folder, with its save function and the paths it supersedes."""

    name: str
    save: Callable[[str], None]
    supersedes: tuple[str, ...] = ()
    partitioned: bool = True


def append(table: Table, df: DataFrame) -> Write:
    """Build a write that appends rows without changing existing ones."""
    return Write(table.name, lambda path: table.conform(df).write.parquet(path))


def append_sorted(table: Table, df: DataFrame, sort_column: str) -> Write:
    """Build an append that is sorted within partitions to enable data skipping on ``sort_column``."""
    return append(table, table.conform(df).sortWithinPartitions(sort_column))


def replace(table: Table, df: DataFrame) -> Write:
    """Build a write that overwrites the whole table. ``df`` may be derived from the table itself."""
    return Write(table.name, append(table, df).save, supersedes=(table.name,))


def replace_load(table: Table, load_id: str, df: DataFrame) -> Write:
    """Build a write that replaces one load's partition and leaves the others unchanged."""
    return Write(
        table.name,
        append(table, df).save,
        supersedes=(f"{table.name}/{LOAD_COLUMN}={load_id}",),
    )


def replace_files(name: str, save: Callable[[str], None]) -> Write:
    """Build a write that replaces a folder of files in another format, such as an export."""
    return Write(name, save, supersedes=(name,), partitioned=False)


class Warehouse:
    """Manages the tables under a root folder, which defaults to a scratch location for this application."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = configure_table_processing(spark)
        self.folder = Folder(spark, root or new_scratch_path(spark, "warehouse"))

    @classmethod
    def copy_of(
        cls, dataset: Dataset, tables: Sequence[Table] = STORED_TABLES
    ) -> Warehouse:
        """Create a scratch warehouse seeded with a dataset's tables."""
        return cls(dataset.spark).import_tables(dataset, tables)

    def import_tables(
        self, dataset: Dataset, tables: Sequence[Table] = STORED_TABLES
    ) -> Warehouse:
        """Copy tables from a dataset, skipping those that already exist in the warehouse."""
        return self._add_missing(tables, dataset.read)

    def create_tables(
        self, tables: Sequence[Table] = STORED_TABLES + REPORT_TABLES
    ) -> Warehouse:
        """Create each missing table as an empty table with its declared schema."""
        return self._add_missing(tables, self._no_rows)

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table. Later appends are not visible in the returned DataFrame."""
        return self._scan(table).selectExpr(*table.columns)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table has not been written yet."""
        return (
            self.read(table) if self.folder.exists(table.name) else self._no_rows(table)
        )

    def read_with_load(self, table: Table) -> DataFrame:
        """Read the table, including the id of the load that wrote each row."""
        return self._scan(table)

    def written_by(self, table: Table, load_id: str) -> DataFrame:
        """Read the rows that a load wrote to a table, even if a later merge has superseded them."""
        partition_path = f"{table.name}/{LOAD_COLUMN}={load_id}"
        archived_paths = (
            f"_replaced/{later_load_id}/{partition_path}"
            for later_load_id in self.folder.children("_replaced")
        )
        for path in filter(self.folder.exists, chain([partition_path], archived_paths)):
            return self.spark.read.schema(table.ddl).parquet(self.folder / path)
        raise ValueError(
            f"what load {load_id} wrote to {table.name} is unknown or has been expired"
        )

    def in_place(self, table: Table, load_id: str) -> bool:
        """Return whether the table still contains the load's original partition."""
        return self.folder.exists(f"{table.name}/{LOAD_COLUMN}={load_id}")

    def stored(self, tables: Sequence[Table] = STORED_TABLES) -> StoredTables:
        return StoredTables(
            *(self.read(table) if table in tables else None for table in STORED_TABLES)
        )

    def upsert(self, table: Table, df: DataFrame) -> Write:
        """Build a write that upserts ``df`` on the table's id column."""
        return self.exchange(table, df.select(table.id_column), df)

    def exchange(
        self,
        table: Table,
        delete_keys_df: DataFrame,
        inserts_df: DataFrame | None = None,
    ) -> Write:
        """Build a write that deletes rows matching ``delete_keys_df`` on all its columns and inserts ``inserts_df``.

        Only load partitions containing a deleted row are rewritten, and each is archived with a single rename
        regardless of its file count. ``delete_keys_df`` is read twice, so it should be materialized.
        """
        key_columns = delete_keys_df.columns
        output_df = (
            self._no_rows(table) if inserts_df is None else table.conform(inserts_df)
        )
        if not self.folder.exists(table.name):
            return append(table, output_df)
        affected_loads = (
            semi_join(self._scan(table), delete_keys_df, key_columns)
            .select(LOAD_COLUMN)
            .distinct()
            .collect()
        )
        load_ids = sorted(load_id for (load_id,) in affected_loads)
        if load_ids:
            existing_df = table.conform(
                self._scan(table).filter(F.col(LOAD_COLUMN).isin(load_ids))
            )
            output_df = anti_join(existing_df, delete_keys_df, key_columns).unionByName(
                output_df
            )
        partition_paths = (
            f"{table.name}/{LOAD_COLUMN}={load_id}" for load_id in load_ids
        )
        return Write(
            table.name, append(table, output_df).save, supersedes=tuple(partition_paths)
        )

    def commit(self, *writes: Write, load_id: str | None = None) -> str:
        """Commit the writes as a single all-or-nothing load and return its id."""
        load_id = self.prepare(*writes, load_id=load_id)
        self.publish(load_id)
        return load_id

    def prepare(self, *writes: Write, load_id: str | None = None) -> str:
        """Stage the data and write the rename manifest. Once this returns, the load can always be completed."""
        attempt_id = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        load_id = load_id or attempt_id
        if self.has_load(load_id):
            raise ValueError(f"load {load_id} was committed before")
        if pending_loads := self.folder.children("_pending"):
            raise RuntimeError(
                f"load {pending_loads[0]} is unfinished: call recover() before reading or writing"
            )

        staging_path = f"_incoming/{attempt_id}"
        self.folder.make(staging_path)
        run_concurrently(
            self.spark,
            [
                partial(write.save, self.folder / f"{staging_path}/{write.name}")
                for write in writes
            ],
        )

        moves = {}
        for write in writes:
            target = (
                f"{write.name}/{LOAD_COLUMN}={load_id}"
                if write.partitioned
                else write.name
            )
            archive_moves = [
                (path, f"_replaced/{load_id}/{path}")
                for path in write.supersedes
                if self.folder.exists(path)
            ]
            moves[write.name] = [
                *archive_moves,
                (f"{staging_path}/{write.name}", target),
            ]
        self.folder.write_text(f"{staging_path}/_moves", json.dumps(moves))
        self.folder.move(f"{staging_path}/_moves", f"_pending/{load_id}")
        return load_id

    def publish(self, load_id: str, only: Collection[Table] | None = None) -> None:
        """Rename a prepared load into place, in write order. Safe to retry.

        If ``only`` is given, just those tables are published and the load remains pending.
        """
        for name, moves in json.loads(
            self.folder.read_text(f"_pending/{load_id}")
        ).items():
            if only is None or name in {table.name for table in only}:
                for source, target in moves:
                    if not self.folder.exists(target):
                        self.folder.move(source, target)
        if only is None:
            self.folder.move(f"_pending/{load_id}", f"_done/{load_id}")

    def recover(self) -> Warehouse:
        """Complete any load that an earlier run prepared but did not fully publish."""
        for load_id in self.folder.children("_pending"):
            self.publish(load_id)
        return self

    def has_load(self, load_id: str) -> bool:
        return self.folder.exists(f"_done/{load_id}") or self.folder.exists(
            f"_pending/{load_id}"
        )

    def _add_missing(
        self, tables: Sequence[Table], get_initial_df: Callable[[Table], DataFrame]
    ) -> Warehouse:
        self.recover()
        if missing_tables := [
            table for table in tables if not self.folder.exists(table.name)
        ]:
            self.commit(
                *(append(table, get_initial_df(table)) for table in missing_tables)
            )
        return self

    def _scan(self, table: Table) -> DataFrame:
        return self.spark.read.schema(f"{table.ddl}, `{LOAD_COLUMN}` string").parquet(
            self.folder / table.name
        )

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.types.items()
        )
        return self.spark.range(1).selectExpr(*null_exprs).filter("false")
