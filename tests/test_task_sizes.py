"""Test that task counts scale with table size, regardless of the initial session configuration."""

from pyspark.sql import DataFrameWriter

from orderloom import session
from orderloom.plans.reports.queries import load_and_report
from orderloom.sources.dataset import Dataset
from tests.feeds import header, line
from tests.support import write_dataset


def test_small_partition_size_defaults_respect_user_overrides(spark, empty_dir):
    user_session = spark.newSession()
    user_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    Dataset(user_session, empty_dir)
    assert user_session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert (
        user_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    )


def test_load_and_report_scales_shuffle_partitions_with_row_count(
    spark, tmp_path, monkeypatch
):
    partition_counts = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        partition_counts[path.rpartition("/")[2].partition("-")[0]] = (
            session.get_shuffle_partitions(spark)
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(session, "TASK_ROWS", 5)
    feed = [
        row
        for order in range(30)
        for row in (header(2 * order, order), line(2 * order + 1, order))
    ]
    initial_partitions = session.get_shuffle_partitions(spark)
    assert (
        load_and_report(spark, write_dataset(tmp_path, order_staging=feed)).count()
        == 30
    )
    assert [
        partition_counts[name]
        for name in ("headers", "numbered", "details", "order_invoice_report")
    ] == [12] * 4
    assert session.get_shuffle_partitions(spark) == initial_partitions
