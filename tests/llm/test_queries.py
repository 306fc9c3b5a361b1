"""Test the query entry points against their SQL definitions, their held-out folds, and the end-to-end pipeline."""

from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.definitions import build_sql_definition
from orderloom.llm import queries
from orderloom.sources.scratch import materialize
from tests.llm.support import (
    LONG_TEXT,
    replace_random_words,
    make_dataframe,
    generate_text,
    table,
)
from tests.support import assert_same_rows, rows_of


def write_corpus(data_dir, documents=(), benchmark=(), labels=()) -> str:
    data_dir.mkdir(exist_ok=True)
    pq.write_table(table(documents), data_dir / "documents.parquet")
    pq.write_table(
        table(benchmark, {"item_id": pa.int64(), "text": pa.string()}),
        data_dir / "benchmark.parquet",
    )
    pq.write_table(
        table(labels, {"doc_id": pa.int64(), "quality": pa.int32()}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def in_fold(doc_id: int, num_folds: int, fold: int) -> bool:
    return crc32(str(doc_id).encode()) % num_folds == fold


@pytest.mark.parametrize(
    "query",
    [queries.identical_documents, queries.similar_documents, queries.benchmark_overlap],
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)",
            [f"{sample_dir}/{name}.parquet"],
        )
    expected = connection.sql(build_sql_definition(query.__name__)).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_repeated_passages_are_summarized_per_document(spark, tmp_path):
    passage = generate_text(1, 100, "abcdefgh")[:400]
    data_dir = write_corpus(tmp_path, [(1, f"<{passage}|{passage}é"), (2, None)])
    expected = [
        (1, 804, 800, 2, sha256("<|é".encode()).hexdigest()),
        (2, 0, 0, 0, sha256().hexdigest()),
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, generate_text(i, 40, "abcdef" if i % 2 else "uvwxyz$"), str(i % 2))
        for i in range(40)
    ]
    labels = [(i, i % 2) for i in range(40)]
    baseline_dir = write_corpus(tmp_path / "honest", rows, labels=labels)
    mislabelled_dir = write_corpus(
        tmp_path / "mislabelled",
        [
            (doc_id, text, "other" if in_fold(doc_id, 4, 2) else lang)
            for doc_id, text, lang in rows
        ],
        labels=[(doc_id, label ^ in_fold(doc_id, 3, 1)) for doc_id, label in labels],
    )
    for query, fold_args in (
        (queries.document_quality, (3, 1)),
        (queries.document_languages, (4, 2)),
    ):
        baseline_rows = rows_of(query(spark, baseline_dir))
        assert all(row[1] == in_fold(row[0], *fold_args) for row in baseline_rows)
        assert_same_rows(query(spark, mislabelled_dir), baseline_rows)

    training_only_dir = write_corpus(
        tmp_path / "fewer", [row for row in rows if not in_fold(row[0], 7, 2)]
    )
    training_scores_df = queries.document_likelihood(spark, baseline_dir).filter(
        "NOT held_out"
    )
    assert_same_rows(
        training_scores_df, queries.document_likelihood(spark, training_only_dir)
    )


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    benchmark_text = generate_text(99, 15)
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(1, 9)}
    texts |= {None: generate_text(9, 150), 10: LONG_TEXT, 11: None, 12: "", 13: "1 2 3"}
    texts |= {
        14: texts[1].replace(" ", "\n"),
        15: replace_random_words(texts[2], 2, 0),
        16: f"{generate_text(16, 80)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "xx" if doc_id else None, "web" if doc_id else None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_text)])
    documents = make_dataframe(spark, rows + rows[:1])

    remaining_ids = [doc_id for doc_id, *_ in rows + rows[:1]]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(11, 12, 13), (1, 14), (15,), (16,)]
    ):
        filtered_df = materialize(stage(spark, documents, data_dir), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert filtered_df.dtypes == documents.dtypes
        assert_same_rows(
            filtered_df.select("doc_id", "text"),
            [(doc_id, texts[doc_id]) for doc_id in remaining_ids],
        )
        documents = filtered_df
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, documents, data_dir)
    assert_same_rows(
        mixed_df.filter("source IS NULL").select("text", "epoch"),
        [(texts[None], n) for n in range(3)],
    )


def test_pipeline_runs_on_empty_input(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        mixed_df.columns
        == ["doc_id", "text", "lang", "source", "shard", "position", "epoch"]
        and mixed_df.isEmpty()
    )
