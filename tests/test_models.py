"""Test that the models beat simple baselines on held-out data, avoid label leakage, and are deterministic."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.definitions import build_sql_definition
from orderloom.plans.models import queries
from orderloom.plans.models.categories import predict_line_categories
from orderloom.plans.models.forecast import forecast_spend
from orderloom.plans.models.payments import (
    predict_invoice_lags,
    predict_pending_probability,
)
from orderloom.plans.models.repairs import build_repair_suggestions
from orderloom.plans.models.segments import cluster_suppliers
from orderloom.plans.models.supplier_matching import supplier_matches
from orderloom.schema import ORDERS, STAGING, SUPPLIERS
from orderloom.sources.dataset import Dataset
from tests import stored
from tests.feeds import header, line, ref
from tests.support import DuckDBReference, assert_same_rows, make_dataframe, rows_of

AFTER_CUTOFF_SQL = "> DATE '2022-08-31'"


@pytest.fixture(scope="module")
def data(spark, samples) -> Dataset:
    return Dataset(spark, str(samples / "sf0.1"))


@pytest.fixture(scope="module")
def truth(samples) -> DuckDBReference:
    reference = DuckDBReference(str(samples / "sf0.1"))
    reference.keep("facts", build_sql_definition("payment_facts"))
    return reference


@pytest.fixture(scope="module")
def small(spark, samples) -> Dataset:
    return Dataset(spark, str(samples / "sf0.01"))


def test_pending_payment_scores_meet_auc_threshold(data, truth):
    scores = dict(
        rows_of(predict_pending_probability(data.orders, data.lines, data.payments))
    )
    labels = dict(
        truth.rows(
            f"SELECT payment_id, invoice_status = 'Pending' FROM facts WHERE invoice_date {AFTER_CUTOFF_SQL}"
        )
    )
    assert scores.keys() == labels.keys()
    assert all(0 <= score <= 1 for score in scores.values())
    paid_scores = sorted(
        scores[payment_id]
        for payment_id, is_pending in labels.items()
        if not is_pending
    )
    pending_scores = [
        scores[payment_id] for payment_id, is_pending in labels.items() if is_pending
    ]
    auc = mean(
        (bisect_left(paid_scores, score) + bisect_right(paid_scores, score)) / 2
        for score in pending_scores
    ) / len(paid_scores)
    assert auc >= 0.65


def test_pending_scores_ignore_holdout_labels_and_partitioning(small):
    relabelled_payments = small.payments.withColumn(
        "invoice_status",
        F.expr(f"IF(invoice_date {AFTER_CUTOFF_SQL}, 'Pending', invoice_status)"),
    )
    actual = predict_pending_probability(
        small.orders, small.lines, relabelled_payments.repartition(5)
    )
    assert sorted(rows_of(actual)) == sorted(
        rows_of(predict_pending_probability(small.orders, small.lines, small.payments))
    )


def test_lag_predictions_beat_median_baseline(data, truth):
    lags_sql = "SELECT order_ref, min(invoice_date - order_date) FROM facts"
    median_lag = median(
        lag
        for _, lag in truth.rows(
            f"{lags_sql} WHERE NOT order_date {AFTER_CUTOFF_SQL} GROUP BY order_ref"
        )
    )
    holdout = truth.rows(
        f"{lags_sql} WHERE order_date {AFTER_CUTOFF_SQL} GROUP BY order_ref"
    )
    predicted = dict(
        rows_of(predict_invoice_lags(data.orders, data.lines, data.payments))
    )
    assert len(predicted) == truth.value(
        f"SELECT count(*) FROM purchase_orders WHERE order_date {AFTER_CUTOFF_SQL}"
    )
    error_ratio = mean(abs(predicted[order] - lag) for order, lag in holdout) / mean(
        abs(median_lag - lag) for _, lag in holdout
    )
    assert error_ratio <= 0.9


def test_lag_predictions_ignore_holdout_payments(small):
    train_refs = small.orders.filter(f"NOT order_date {AFTER_CUTOFF_SQL}").selectExpr(
        "order_ref AS order_parent_ref"
    )
    actual = predict_invoice_lags(
        small.orders,
        small.lines.join(train_refs, "order_parent_ref").repartition(5),
        small.payments,
    )
    assert sorted(rows_of(actual)) == sorted(
        rows_of(predict_invoice_lags(small.orders, small.lines, small.payments))
    )


def test_line_categories_meet_accuracy_threshold(data, truth):
    labels = truth.rows(f"""
        SELECT order_line_id, split_part(o.order_description, ',', 1)
        FROM order_lines JOIN purchase_orders o ON o.order_ref = order_parent_ref WHERE order_date {AFTER_CUTOFF_SQL}
        """)
    predicted = dict(rows_of(predict_line_categories(data.orders, data.lines)))
    assert len(predicted) == len(labels)
    assert mean(predicted[line_id] == label for line_id, label in labels) >= 0.7


def test_line_categories_ignore_holdout_labels_case_and_padding(small):
    relabelled_orders = small.orders.withColumn(
        "order_description",
        F.expr(f"IF(order_date {AFTER_CUTOFF_SQL}, '?', order_description)"),
    )
    padded_upper_lines = small.lines.withColumn(
        "order_description", F.expr("concat(' ', upper(order_description), ' ')")
    )
    assert_same_rows(
        predict_line_categories(relabelled_orders, padded_upper_lines),
        predict_line_categories(small.orders, small.lines),
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_supplier_clusters_are_compact_and_deterministic(spark, samples, size):
    orders = Dataset(spark, str(samples / size)).orders
    rows = sorted(rows_of(cluster_suppliers(orders)))
    assert rows == sorted(rows_of(cluster_suppliers(orders.repartition(5))))
    features = np.array([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    squared_distances = np.stack(
        [
            ((points - points[segments == index].mean(axis=0)) ** 2).sum(axis=1)
            for index in range(5)
        ],
        axis=1,
    )
    assigned_distances = squared_distances[np.arange(len(points)), segments]
    assert (assigned_distances <= squared_distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.55 * (points**2).sum()


def test_identical_suppliers_share_a_segment(spark):
    orders = make_dataframe(
        spark,
        ORDERS,
        [
            (ref(index), date(2022, 1, 1), index, 7, "Tools", "Open")
            for index in range(3)
        ],
    )
    assert_same_rows(
        cluster_suppliers(orders),
        [(index, 0.0, math.log(8), 0.0, 0) for index in range(3)],
    )


def test_forecast_beats_naive_baseline(data, truth):
    category_month = (
        "(split_part(order_description, ',', 1), date_trunc('month', order_date)::DATE)"
    )
    actual = dict(
        truth.rows(
            f"SELECT {category_month}, sum(order_total_amount) FROM purchase_orders GROUP BY ALL"
        )
    )
    forecast = (
        forecast_spend(data.orders.filter("order_date < DATE '2022-08-01'"))
        .filter("active_months > 12")
        .collect()
    )
    outcomes = [(row, actual[row.category, row.forecast_month]) for row in forecast]
    error = sum(abs(row.forecast_spend - spend) for row, spend in outcomes)
    naive_error = sum(
        abs(actual[row.category, date(2022, 7, 1)] - spend) for row, spend in outcomes
    )
    assert len(outcomes) == 60
    assert error < naive_error
    assert (
        mean(row.low_spend <= spend <= row.high_spend for row, spend in outcomes) >= 0.7
    )


def test_forecast_is_unaffected_by_partial_month_and_outlier_year(spark):
    order_dates = [
        date(2022, month, day) for month in range(1, 10) for day in (15, 28)
    ][:-1] + [date(202, 5, 1)]
    orders = make_dataframe(
        spark,
        ORDERS,
        [
            (ref(index), day, 1, 500, "Tools", "Open")
            for index, day in enumerate(order_dates)
        ],
    )
    assert rows_of(forecast_spend(orders, horizon=1)) == [
        ("Tools", date(2022, 10, 1), 1000, 1000, 1000, 10, 0)
    ]


@pytest.mark.parametrize("year", [2012, 2024, 2032, 2202, 9999])
def test_forecast_is_robust_to_one_mistyped_year(spark, small, year):
    def get_monthly_totals(orders):
        return sorted(
            rows_of(
                forecast_spend(orders)
                .groupBy("forecast_month")
                .sum("forecast_spend", "later_orders")
            )
        )

    outlier_df = make_dataframe(
        spark, ORDERS, [stored.order(1, total=500, day=date(year, 5, 1))]
    )
    for before, after in zip(
        get_monthly_totals(small.orders),
        get_monthly_totals(small.orders.unionByName(outlier_df)),
        strict=True,
    ):
        assert after == (
            before[0],
            pytest.approx(before[1], rel=Decimal("0.02")),
            int(year > 2022),
        )


def test_forecast_excludes_orders_after_as_of_date(small):
    expected = forecast_spend(
        small.orders.filter("order_date <= DATE '2022-05-31'"), as_of=date(2022, 5, 31)
    )
    forecast = forecast_spend(small.orders, as_of=date(2022, 5, 31)).filter(
        "active_months > 0"
    )
    assert_same_rows(forecast.drop("later_orders"), expected.drop("later_orders"))


@pytest.mark.parametrize("months", [1, 5, 17, 300])
def test_constant_spend_forecast_is_independent_of_history_length(spark, months):
    month_ends = [
        date(2000 + month // 12, month % 12 + 1, 1) - timedelta(1)
        for month in range(months)
    ]
    orders = make_dataframe(
        spark,
        ORDERS,
        [
            stored.order(index, total=700, day=day)
            for index, day in enumerate(month_ends)
        ],
    )
    assert rows_of(
        forecast_spend(orders, horizon=1).select("forecast_spend", "active_months")
    ) == [(700, months)]


def test_matches_closest_name_when_contact_details_are_shared(spark):
    names = ["HARBOUR FOODS LTD", "QUAYSIDE STEEL LTD", "NORTHGATE PAPER LTD"]
    suppliers = [
        stored.supplier(*id_and_name, email="desk@firm.example", mobile="51112222")
        for id_and_name in enumerate(names)
    ]
    feed = [
        header(1, 1, supplier_name="QUAYSIDE STEL LTD"),
        header(2, 1, supplier_name="QUAYSIDE STEELWORKS"),
    ]
    matches = supplier_matches(
        make_dataframe(spark, STAGING, feed),
        make_dataframe(spark, SUPPLIERS, suppliers),
    )
    assert rows_of(matches.select("matched_name")) == [("QUAYSIDE STEEL LTD",)] * 2


def test_high_frequency_contact_details_are_disambiguated_by_name(spark):
    names = [f"{md5(bytes([index])).hexdigest()[:9]} TRADING" for index in range(90)]
    suppliers = [
        stored.supplier(*id_and_name, email="desk@firm.example", mobile="51112222")
        for id_and_name in enumerate(names)
    ]
    feed_names = [
        names[40][1:],
        names[50].replace("TRADING", "EXPORTS AND IMPORTS"),
        "STRANGER TRADING",
    ]
    feed = [header(seq, 1, supplier_name=name) for seq, name in enumerate(feed_names)]
    matches = supplier_matches(
        make_dataframe(spark, STAGING, feed),
        make_dataframe(spark, SUPPLIERS, suppliers),
    )
    assert_same_rows(
        matches.select("supplier_name", "matched_supplier_id"),
        list(zip(feed_names, [40, 50, None])),
    )


def test_contact_detail_frequency_counts_distinct_companies(spark):
    # The companies, contacts and contact details are synthetic.
    details = ("1 Main Road", "51112222", None, "desk@firm.example")
    suppliers = [
        (supplier_id, "ACME FOODS LTD", f"Clerk {supplier_id}", *details)
        for supplier_id in range(20)
    ]
    suppliers.append((20, "ACME FOODS LIMITED", "Clerk 20", *details))
    feed = [header(1, 1, supplier_name="ACME HOLDINGS")]
    matches = supplier_matches(
        make_dataframe(spark, STAGING, feed),
        make_dataframe(spark, SUPPLIERS, suppliers),
    )
    assert rows_of(matches.select("matched_supplier_id", "shared_details")) == [
        (0, "address,email,domain,number")
    ]


def test_matches_on_unique_combination_of_high_frequency_details(spark):
    # The companies and contact details are synthetic. Any two of the feed's three details are shared by 21 companies.
    feed_details = ("1 Main Road", "51112222", "desk@firm.example")
    other_details = ("9 Side Lane", "59998888", "post@other.example")
    details = [
        (*feed_details[:index], other_details[index], *feed_details[index + 1 :])
        for index in range(3)
    ] * 21 + [feed_details]
    suppliers = [
        (
            supplier_id,
            md5(bytes([supplier_id])).hexdigest(),
            "Clerk",
            address,
            mobile,
            None,
            email,
        )
        for supplier_id, (address, mobile, email) in enumerate(details)
    ]
    feed = [header(1, 1, supplier_name="RENAMED")]
    matches = supplier_matches(
        make_dataframe(spark, STAGING, feed),
        make_dataframe(spark, SUPPLIERS, suppliers),
    )
    assert rows_of(matches.select("matched_supplier_id")) == [(63,)]


def test_matches_renamed_suppliers_but_not_unknown_suppliers(small):
    bucket_sql = "pmod(xxhash64(supplier_name), 8)"
    obfuscated_name = F.expr(
        f"IF({bucket_sql} = 0, concat('~', reverse(supplier_name)), supplier_name)"
    )
    unique_domain_sql = (
        "count(*) OVER (PARTITION BY split_part(supp_email, '@', 2)) = 1"
    )
    suppliers = small.suppliers.withColumn(
        "forgotten", F.expr(f"{bucket_sql} = 1 AND {unique_domain_sql}")
    )
    matches = supplier_matches(
        small.staging.withColumn("supplier_name", obfuscated_name),
        suppliers.filter("NOT forgotten"),
    )
    matches_by_key = {
        (row.supplier_name, row.supp_contact_name): row for row in matches.collect()
    }

    true_positives, false_positives = [], []
    for supplier in suppliers.collect():
        if renamed := matches_by_key.get(
            ("~" + supplier.supplier_name[::-1], supplier.supp_contact_name)
        ):
            true_positives.append(
                renamed.is_match and renamed.matched_name == supplier.supplier_name
            )
        if unknown := matches_by_key.get(
            (supplier.supplier_name, supplier.supp_contact_name)
        ):
            false_positives.append(unknown.is_match)
    assert len(true_positives) >= 10 and mean(true_positives) >= 0.8
    assert len(false_positives) >= 10 and mean(false_positives) <= 0.2


def test_repair_suggestions_recover_most_masked_values(small):
    columns = [
        "order_date",
        "order_line_amount",
        "order_status",
        "invoice_date",
        "invoice_status",
    ]
    masked_columns = {
        name: F.expr(f"IF(pmod(xxhash64(src_seq), 50) = {index}, '???', {name})")
        for index, name in enumerate(columns)
    }
    suggestions = (
        build_repair_suggestions(small.staging.withColumns(masked_columns))
        .filter("raw_value = '???' AND confidence > 0.5")
        .collect()
    )
    feed_by_seq = {
        row["src_seq"]: row
        for row in DuckDBReference(small.folder.location.removeprefix("file:"))
        .result("feed")
        .to_pylist()
    }
    parsed_columns = {
        "order_date": "order_day",
        "invoice_date": "invoice_day",
        "order_line_amount": "line_amount",
    }
    for name in columns:
        hits = [
            row.suggested_value
            == str(feed_by_seq[row.src_seq][parsed_columns.get(name, name)])
            for row in suggestions
            if row.column_name == name
        ]
        assert len(hits) >= 30 and mean(hits) >= 0.75, name


def test_repair_suggestions_prefer_recoverable_text_over_context(spark):
    # The data entry errors are synthetic.
    feed = [
        *(line(seq, 1, order_date="5/3/2022") for seq in range(10, 30)),
        line(
            1,
            1,
            order_status="Canceled",
            order_line_amount="S,ooo",
            invoice_date="2022-06-26",
        ),
        header(2, 1, order_total_amount="$27,500", order_date="TBC"),
        header(3, 2, order_date="TBC"),
        line(4, 1, invoice_status="Disputed"),
        line(5, 1, invoice_status=None),
    ]
    expected = [
        (1, "order_status", "Cancelled"),
        (1, "order_line_amount", "5000"),
        (1, "invoice_date", "2022-06-26"),
        (2, "order_total_amount", "27500"),
        (2, "order_date", "2022-03-05"),
        (3, "order_date", None),
        (4, "invoice_status", None),
        (5, "invoice_status", "Paid"),
    ]
    assert_same_rows(
        build_repair_suggestions(make_dataframe(spark, STAGING, feed)).select(
            "src_seq", "column_name", "suggested_value"
        ),
        expected,
    )


MODELS = {
    queries.predict_pending_payments: "pending_score",
    queries.predict_invoice_lag: "predicted_lag_days",
    queries.classify_line_spend: "predicted_category",
    queries.segment_suppliers: "segment",
    queries.forecast_monthly_spend: "forecast_spend",
    queries.match_new_suppliers: "match_score",
    queries.suggest_reject_repairs: "column_name",
}


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_case_and_empty_datasets(
    spark, awkward_dir, empty_dir, model
):
    outputs = [
        value for (value,) in rows_of(model(spark, awkward_dir).select(MODELS[model]))
    ]
    assert outputs and all(
        isinstance(value, str) or math.isfinite(value) for value in outputs
    )
    assert model(spark, empty_dir).isEmpty()
