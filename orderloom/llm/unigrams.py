"""Full-vocabulary unigram model with add-one (Laplace) smoothing, used as a baseline for other language models.

The vocabulary grows with the corpus, so it is neither collected nor broadcast. Documents are packed into
dictionary-encoded *blocks*, and only each block's dictionary is joined with the vocabulary. Even the most
frequent word therefore contributes just one row per block to the join.
"""

from __future__ import annotations

from itertools import chain
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from orderloom.llm.corpus import KEY_TYPE, document_key, settled, text_or_empty
from orderloom.llm.tasks import (
    CHUNK_BYTES,
    Rows,
    chunked,
    map_rows,
    pack_array,
    row_bytes,
    unpack_array,
)
from orderloom.llm.words import split_words
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import materialize

BLOCK_BYTES = 16 << 20
_BLOCK_SCHEMA = f"keys array<{KEY_TYPE}>, lengths binary, codes binary, learned bigint, words array<bigint>, counts array<bigint>"


@settled
def unigram_scores(
    documents: DataFrame, learn_from: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each distinct ``key``.

    A text's tokens are its ASCII-lowercased words plus one end-of-text token. The model is trained on the rows
    matching ``learn_from``. Given N training tokens and a vocabulary of size V, a token seen c times scores
    log10((c + 1) / (N + V + 1)). Words are identified by 64-bit hashes.

    Null text is treated as empty and has only the end-of-text token. Duplicate rows each count in training.
    With no training rows, every token is out of vocabulary and scores 0. Texts are never truncated.
    """
    texts = documents.select(
        document_key(),
        F.coalesce(learn_from, F.lit(False)),
        text_or_empty().cast("binary"),
    )
    packed = map_rows(
        texts.toDF("key", "learn", "text"),
        lambda rows: _pack_blocks(rows, block_bytes),
        _BLOCK_SCHEMA,
    )
    with_ids = packed.withColumns(
        {"task": F.spark_partition_id(), "block": F.monotonically_increasing_id()}
    )
    blocks = materialize(with_ids, "blocks")

    counts = blocks.select(
        F.inline(F.arrays_zip("words", "counts")).alias("word", "count")
    )
    vocabulary = materialize(
        counts.filter("count > 0").groupBy("word").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    distinct_words, train_words = vocabulary.agg(F.count("*"), F.sum("count")).first()
    end_tokens = blocks.agg(F.sum("learned")).first()[0] or 0
    train_tokens = (train_words or 0) + end_tokens
    vocab_size = distinct_words + (end_tokens > 0)

    block_words = blocks.select(
        "task", "block", F.posexplode("words").alias("code", "word")
    )
    # toDF assigns new attribute IDs, which Spark needs to disambiguate the two sides of the cogroup.
    known = (
        block_words.join(vocabulary, "word")
        .drop("word")
        .toDF("task", "block", "code", "count")
    )
    cogrouped = _group_by_block(blocks.drop("words", "counts")).cogroup(
        _group_by_block(known)
    )
    sums = cogrouped.applyInArrow(
        _sum_log_counts, f"key {KEY_TYPE}, words bigint, known bigint, logs double"
    ).distinct()
    n_tokens = F.col("words") + 1
    return sums.select(
        "key",
        n_tokens.alias("n_tokens"),
        (F.col("known") + int(end_tokens > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("logs")
            + log10(end_tokens + 1)
            - n_tokens * log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _pack_blocks(rows: Rows, block_bytes: int) -> Rows:
    """Pack documents into dictionary-encoded blocks.

    A word's *code* is its index in the block's ``words``, and ``counts`` covers training documents only.
    """
    hashed_chunks = map(
        _hash_document_words, chunked(rows, min(block_bytes, CHUNK_BYTES), row_bytes)
    )
    for block in chunked(hashed_chunks, block_bytes, lambda chunk: chunk[0]):
        _, keys, is_train, hashes, lengths = zip(*block)
        # Arrow's default allocator would retain the hash table's memory for the worker's lifetime.
        encoded = pc.dictionary_encode(
            np.concatenate(hashes), memory_pool=pa.system_memory_pool()
        )
        is_train = np.concatenate(is_train)
        lengths = np.concatenate(lengths)
        words = encoded.dictionary
        codes = encoded.indices.to_numpy()
        counts = np.bincount(codes[np.repeat(is_train, lengths)], minlength=len(words))
        yield [*chain(*keys)], pack_array(lengths), pack_array(
            codes
        ), is_train.sum(), words.to_numpy(), counts


def _hash_document_words(rows: list[tuple]) -> tuple:
    """Tokenize a chunk of documents, returning its byte size, keys, training flags, word hashes and word counts."""
    keys, is_train, texts = zip(*rows)
    words = split_words(texts)
    return (
        sum(map(row_bytes, rows)),
        keys,
        is_train,
        words.hashes.view(np.int64),
        np.diff(words.offsets),
    )


def _group_by_block(rows: DataFrame) -> GroupedData:
    """Group rows by block, partitioning by the id of the task that packed it.

    Blocks are few and large, so hash partitioning would cause skew.
    """
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "task"
    ).groupBy("task", "block")


def _sum_log_counts(block: pa.Table, known: pa.Table) -> pa.Table:
    """Return each document's word count, in-vocabulary word count and sum of log10(c + 1) over its words."""
    lengths = unpack_array(block["lengths"][0].as_py(), np.int64)
    codes = unpack_array(block["codes"][0].as_py(), np.int32)
    log_counts = np.zeros(codes.max(initial=0) + 1)
    log_counts[known["code"].to_numpy()] = np.log10(known["count"].to_numpy() + 1)
    log_counts_by_doc = map(log_counts.take, np.split(codes, np.cumsum(lengths)[:-1]))
    n_known, log_sums = zip(
        *((np.count_nonzero(values), values.sum()) for values in log_counts_by_doc)
    )
    return pa.table(
        {
            "key": block["keys"][0].values,
            "words": lengths,
            "known": n_known,
            "logs": log_sums,
        }
    )
