"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.keys import first_per_key, skew_join
from orderloom.plans.migration.load import migrate
from orderloom.plans.models.queries import suggest_reject_repairs
from orderloom.plans.payables.queries import pending_invoice_ageing
from orderloom.plans.quality.queries import check_email
from orderloom.plans.reports.details import build_order_details
from orderloom.plans.reports.invoices import invoice_report
from orderloom.plans.reports.queries import second_highest_order
from orderloom.plans.reports.steps import supplier_order_total
from orderloom.session import configure_skew_handling, settings
from orderloom.sources.dataset import Dataset
from orderloom.sources.warehouse import Warehouse

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "10000"}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which two thirds of the rows have key 0."""
    return spark.range(90_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, id, 0) AS key", "id AS src_seq"
    )


def test_duplicates_are_dropped_before_shuffle(skewed, plan_of):
    pre_shuffle_plan = plan_of(first_per_key(skewed, ["key"])).partition("Exchange")[2]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.parametrize("partitions", ["8", "2500"])
def test_skew_join_splits_hot_key_even_when_grouped_by_join_key(
    spark, skewed, plan_of, partitions
):
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(
        configure_skew_handling(spark), NO_BROADCAST_CONF | low_threshold_conf
    ):
        joined_df = skew_join(skewed, skewed.groupBy("key").count(), "key")
        result = joined_df.groupBy("key").agg(F.sum(F.col("src_seq") / F.col("count")))
        result.collect()
        assert "skew=true" in plan_of(result)


def test_invoice_report_shuffles_only_for_joins(spark, sample_dir, plan_of):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(
            invoice_report(build_order_details(Dataset(spark, sample_dir).stored()))
        )
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (3, 6)


def test_date_filter_is_pushed_down_through_view(spark, sample_dir, plan_of):
    assert "GreaterThanOrEqual(order_date,2022-01-01)" in plan_of(
        supplier_order_total(spark, sample_dir), "formatted"
    )


def test_status_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(invoice_status,Pending)" in plan_of(
        pending_invoice_ageing(spark, sample_dir), "formatted"
    )


def test_quality_check_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(check_email(spark, sample_dir), "formatted")
    assert "ReadSchema: struct<src_seq:bigint,supp_email:string>" in plan


def count_staging_scans(plans: list[str]) -> int:
    return sum(
        len(re.findall(r"FileScan parquet .*order_staging\.parquet", plan))
        for plan in plans
    )


def test_load_scans_staging_four_times_with_no_rescan_for_quarantine(
    spark, sample_dir, written_plans
):
    data = Dataset(spark, sample_dir)
    with settings(spark, NO_BROADCAST_CONF | FULL_PATHS_CONF):
        migrate(Warehouse.copy_of(data), data.staging, "feed")
    (quarantine_plan,) = (plan for plan in written_plans if "target_table" in plan)
    assert (
        count_staging_scans([quarantine_plan]) == 0
        and "Exchange" not in quarantine_plan
    )
    assert count_staging_scans(written_plans) == 4


def test_repair_suggestions_scan_staging_twice(
    spark, sample_dir, written_plans, plan_of
):
    with settings(spark, FULL_PATHS_CONF):
        final_plan = plan_of(suggest_reject_repairs(spark, sample_dir))
    assert count_staging_scans([*written_plans, final_plan]) == 2


def test_ranked_order_filter_is_pushed_down_to_order_and_line_scans(
    spark, sample_dir, plan_of
):
    plan = plan_of(second_highest_order(spark, sample_dir), "formatted")
    assert "EqualTo(order_ref,PO" in plan and "EqualTo(order_parent_ref,PO" in plan
