"""What all operators assume about a table of documents: an integer ``doc_id`` and a ``text``.

Ids may be null or repeated, so results find their way back to the rows by a *key* of id and text.
Operators select the columns they read before they add any, so other columns never get in the way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.keys import first_per_key
from orderloom.session import configure_skew_handling
from orderloom.sources.scratch import materialize_job

WHITESPACE_CHARS = r"\x20\x09-\x0D"
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_skew_handling(spark).read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """The ``text`` column, with null as the empty text."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """``key``: equal for rows with the same id, null included, and the same text."""
    return make_document_key(F.col("doc_id"), F.xxhash64(text_or_empty()))


def make_document_key(doc_id: Column, text_hash: Column) -> Column:
    """The cast gives a key the type it has when read from a table. Otherwise joining the two costs a shuffle."""
    return F.struct(doc_id, text_hash).cast(KEY_TYPE).alias("key")


def lowest_id_first() -> list[Column]:
    """A total order of keys in which a missing id comes last."""
    return [F.asc_nulls_last("key.doc_id"), F.asc("key.text_hash")]


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, as text, leaves this remainder. A row without an id is in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold,
        F.lit(False),
    )


def row_struct() -> Column:
    """``row``: all columns in one struct, out of reach of any working column."""
    return F.struct("*").alias("row")


def metadata_hash(row: Column) -> Column:
    """A hash of everything in a row but its text, whatever the types."""
    return F.xxhash64(F.to_json(row.dropFields("text")))


def filter_documents_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """One row, with all its columns, for each ``key`` given. The texts are shuffled once."""
    packed = documents.select(document_key(), row_struct())
    single = first_per_key(packed, ["key"], [metadata_hash(F.col("row"))])
    return single.join(keys.select("key"), "key", "left_semi").select("row.*")


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have an operator of many steps return its result as a written table, and release all else it wrote."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        return materialize_job(
            rows.sparkSession,
            operator.__name__.strip("_"),
            lambda: operator(rows, *args, **options),
        )

    return run
