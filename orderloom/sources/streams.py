"""Streaming sources for reading landing folders and replaying stored tables in slices."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orderloom.schema import Table
from orderloom.session import run_concurrently
from orderloom.sources.folders import Folder
from orderloom.sources.scratch import new_scratch_path

REPLAY_SLICES = 3
BATCH_BYTES = 16 << 30

# By default Spark ignores files over a week older than the newest one. Late files must always be processed here.
_LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing folder using the table's declared schema.

    Each micro-batch reads the oldest files up to ``batch_bytes``, and at least one. The rest go in later batches.
    """
    return _build_landing_reader(spark, batch_bytes).schema(table.ddl).parquet(folder)


def read_line_stream(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from text files in a landing folder, processing each path once.

    A large file may be delivered as a folder of part files, in which case ``file_name`` is the folder name.
    """
    landing_folder = Folder(spark, folder)
    depth = landing_folder.location.replace("//", "/").count("/") + 1
    uri_segment = F.split("_metadata.file_path", "/+")[depth]
    file_name = F.url_decode(F.replace(uri_segment, F.lit("+"), F.lit("%2B")))
    lines_df = _build_landing_reader(spark, batch_bytes).text(landing_folder.location)
    return lines_df.select(
        file_name.alias("file_name"), F.col("value").alias("line_text")
    )


def replay(
    df: DataFrame, table: Table, slices: int = REPLAY_SLICES
) -> Iterator[DataFrame]:
    """Replay a table as a stream, ordered by its first column, to backfill or test a streaming job.

    Each iteration adds one roughly equal-sized slice to the landing folder and yields a stream over that folder.
    Files within a slice are unordered, so each slice is processed as a single micro-batch.
    """
    spark = df.sparkSession
    id_col = F.col(table.id_column)
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    probabilities = [index / slices for index in range(1, slices)]
    split_points = (
        [
            int(quantile)
            for quantile in df.approxQuantile(table.id_column, probabilities, 0.01)
        ]
        if probabilities
        else []
    )

    def write_slice(
        index: int, lower_bound: int | None, upper_bound: int | None
    ) -> None:
        slice_df = (
            df if lower_bound is None else df.filter(id_col > F.expr(str(lower_bound)))
        )
        slice_df = (
            slice_df
            if upper_bound is None
            else slice_df.filter(id_col <= F.expr(str(upper_bound)))
        )
        slice_df.write.parquet(folder / f"waiting/{index}")

    slice_bounds = list(pairwise([None, *split_points, None]))
    run_concurrently(
        spark,
        [
            partial(write_slice, index, *bounds)
            for index, bounds in enumerate(slice_bounds)
        ],
    )
    for index in range(len(slice_bounds)):
        folder.move(f"waiting/{index}", f"landing/{index}")
        yield read_table_stream(spark, folder / "landing", table, batch_bytes=None)


def _build_landing_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(**_LANDING_OPTIONS)
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )
