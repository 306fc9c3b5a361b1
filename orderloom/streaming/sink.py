"""Write micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.keys import build_key_range_filter, last_per_key, semi_join
from orderloom.schema import Field, Table
from orderloom.session import apply_defaults
from orderloom.sources.scratch import scratch_scope
from orderloom.sources.warehouse import Warehouse, Write, append_sorted, replace

# Use RocksDB because state that is never evicted must stay off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_job(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    build_writes: Callable[[DataFrame, int], Sequence[Write]],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a job that commits the writes of each micro-batch as one load.

    The load ID is derived from the batch ID, so commits are idempotent when Spark retries a batch after
    a failure. ``every`` is the trigger interval, such as ``"5 minutes"``. If it is set, the job keeps
    running; otherwise it processes all available data and stops.
    """
    checkpoint_path = f"_streams/{name}"
    if warehouse.has_load(_make_load_id(name, 0)) and not warehouse.folder.exists(
        checkpoint_path
    ):
        raise RuntimeError(
            f"the checkpoint of {name} is gone, so new batches would be taken for repeated ones"
        )
    apply_defaults(stream.sparkSession, STATE_SETTINGS)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = _make_load_id(name, batch_id)
        if warehouse.recover().has_load(load_id):
            # Spark's streaming state advances only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark):
            warehouse.commit(*build_writes(batch_df, batch_id), load_id=load_id)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.folder / checkpoint_path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(commit_batch)
        .start()
    )


def _make_load_id(job_name: str, batch_id: int) -> str:
    return f"{job_name}-{batch_id:010d}"


@dataclass(frozen=True)
class LiveTable:
    """A keyed, merge-on-read table maintained by streaming upserts.

    Each batch appends only its changed rows, and reads return the latest version of each key.
    Every ``compact_every`` batches the table is compacted to remove superseded versions. Rows are sorted
    by ``sorted_by`` (default: the first key column) so that a batch can skip data outside its key ranges.
    """

    table: Table
    compact_every: int = 50
    sorted_by: str | None = None

    @property
    def versions(self) -> Table:
        return Table(
            self.table.name,
            (*self.table.fields, Field("batch_id", "bigint")),
            self.table.key,
        )

    def read(
        self, warehouse: Warehouse, filter_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally semi-joined to ``filter_keys`` on all of its columns."""
        df = warehouse.read_or_empty(self.versions)
        if filter_keys is not None and warehouse.folder.exists(self.table.name):
            pruned_df = df.filter(
                build_key_range_filter(self._order, filter_keys.select(self._order))
            )
            df = semi_join(pruned_df, filter_keys, filter_keys.columns)
        return self.table.conform(last_per_key(df, self.table.key, ["batch_id"]))

    def update(self, warehouse: Warehouse, df: DataFrame, batch_id: int) -> Write:
        """Return a write that upserts ``df`` by key, compacting the table when due."""
        new_versions = self.versions.conform(df.withColumn("batch_id", F.lit(batch_id)))
        if (batch_id + 1) % self.compact_every:
            return append_sorted(self.versions, new_versions, self._order)
        all_versions = warehouse.read_or_empty(self.versions).unionByName(new_versions)
        latest_versions = last_per_key(all_versions, self.table.key, ["batch_id"])
        sorted_df = latest_versions.repartitionByRange(
            self._order, *self.table.key
        ).sortWithinPartitions(self._order)
        return replace(self.versions, sorted_df)

    @property
    def _order(self) -> str:
        return self.sorted_by or self.table.key[0]
