"""Helpers for building small corpora with edge-case rows. All texts are synthetic test data."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "row_num",
        "size",
        "score",
        "count",
        "root",
        "position",
        "term",
        "start",
        "spans",
        "content",
    ),
    *("label", "chance", "entry", "shard", "part", "speaker", "block", "name", "a.b"),
)


def table(rows: Iterable[tuple], types: dict = DOCUMENT_TYPES) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], types: dict = DOCUMENT_TYPES
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that have conflicting names and a non-comparable map type."""
    extra_columns = {
        name: F.create_map(F.lit(name), F.lit(1))
        for name in CONFLICTING_COLUMN_NAMES
        if name not in types
    }
    return (
        spark.createDataFrame(table(rows, types))
        .repartition(3)
        .withColumns(extra_columns)
    )


def generate_text(
    seed: int,
    num_words: int,
    alphabet: str = "abcdefghijklmnopé",
    vocabulary: int = 3000,
) -> str:
    vocab_rng = random.Random(alphabet)
    text_rng = random.Random(seed)
    vocab_words = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 9)))
        for _ in range(vocabulary)
    ]
    return " ".join(text_rng.choices(vocab_words, k=num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


LONG_TEXT = generate_text(0, 60_000)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "Lone"),
    (9005, "lone"),
    (9006, "É two words\x00 📦"),
    (9007, "é two words\x00 📦"),
    (9008, generate_text(1, 90)),
    (9008, generate_text(1, 90)),
    (9008, generate_text(2, 90)),
    (None, generate_text(2, 90)),
    (None, generate_text(3, 90)),
    (None, None),
    (None, None),
    (-9009, LONG_TEXT),
    (2**63 - 1, "x" * 3000),
]
