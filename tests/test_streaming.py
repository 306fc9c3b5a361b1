"""Test streaming behaviour across micro-batch boundaries and recovery from failures during commit."""

from dataclasses import replace
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.plans.migration.plan import LoadPlan
from orderloom.schema import (
    INVOICE_REPORT,
    LINES,
    ORDERS,
    PAYMENTS,
    QUARANTINE,
    STAGING,
    SUPPLIERS,
    Table,
)
from orderloom.session import settings
from orderloom.sources.dataset import Dataset
from orderloom.sources.streams import read_line_stream, replay, read_table_stream
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import loading, monitors, reports
from orderloom.streaming.sink import LiveTable
from tests.feeds import header, line, ref
from tests.support import (
    DuckDBReference,
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    rows_of,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes rows to a new file in the landing directory and returns a stream over the directory."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def write_file(*rows, table: Table = STAGING):
        pq.write_table(
            make_arrow_table(table, rows), landing_dir / f"{next(file_ids)}.parquet"
        )
        return read_table_stream(spark, str(landing_dir), table)

    return write_file


def make_failing_warehouse(step: str, warehouse: Warehouse) -> Warehouse:
    """Return a Warehouse at the same location that raises at the given step (``prepare`` or ``publish``)."""

    def raise_interrupted(*_, **__):
        raise InterruptedError

    failing_warehouse = Warehouse(warehouse.spark, warehouse.folder.location)
    setattr(failing_warehouse, step, raise_interrupted)
    return failing_warehouse


def test_migration_holds_orphan_rows_and_keeps_earliest_header(warehouse, land):
    warehouse.create_tables()
    first_batch = [
        line(1, 2),
        header(
            2, 1, supplier_name="LATE", supp_email="?", order_description="Earliest"
        ),
        header(3, 1, order_description="Stand-in"),
        line(4, 1),
    ]
    loading.start_streaming_migration(land(*first_batch), warehouse).awaitTermination()
    assert rows_of(warehouse.read(ORDERS).select("order_description")) == [
        ("Stand-in",)
    ]
    assert_same_rows(warehouse.read(loading.HELD_ROWS).select("src_seq"), [(1,), (2,)])

    stream = land(
        line(5, 2, invoice_reference="INV_REPEAT"), header(6, 2, supplier_name="LATE")
    )
    with pytest.raises(StreamingQueryException):
        loading.start_streaming_migration(
            stream, make_failing_warehouse("publish", warehouse)
        ).awaitTermination()
    loading.start_streaming_migration(stream, warehouse).awaitTermination()

    orders = warehouse.read(ORDERS).join(warehouse.read(SUPPLIERS), "supplier_id")
    expected = [(ref(1), "Earliest", "LATE"), (ref(2), "Tools", "LATE")]
    assert_same_rows(
        orders.select("order_ref", "order_description", "supplier_name"), expected
    )
    assert_same_rows(
        warehouse.read(PAYMENTS).select("order_line_id", "invoice_reference"),
        [(1, "INV_1"), (2, "INV_1")],
    )
    assert warehouse.read(loading.HELD_ROWS).isEmpty()
    assert_same_rows(loading.ORDER_SOURCES.read(warehouse), [(ref(1), 2), (ref(2), 6)])
    assert rows_of(warehouse.read(QUARANTINE).select("src_seq", "target_table")) == [
        (2, "suppliers")
    ]


@pytest.mark.parametrize("step", ["prepare", "publish"])
def test_new_lines_are_written_exactly_once_after_failure(spark, warehouse, land, step):
    def run_deduplication(stream, target: Warehouse) -> None:
        loading.start_line_deduplication(
            stream, target, make_dataframe(spark, LINES, [])
        ).awaitTermination()

    run_deduplication(land(line(2, 1), line(1, 1)), warehouse)
    with pytest.raises(StreamingQueryException):
        run_deduplication(
            land(line(3, 1), line(4, 2)), make_failing_warehouse(step, warehouse)
        )
    run_deduplication(land(line(5, 2), line(6, 3)), warehouse)
    assert_same_rows(
        warehouse.read(loading.NEW_LINES).select("src_seq"), [(1,), (4,), (6,)]
    )


@pytest.mark.parametrize("step", ["prepare", "publish"])
def test_streaming_state_counts_replayed_batch_once(warehouse, land, step):
    row = line(1, 1, sent_at=datetime(2023, 1, 5, 9))
    monitors.start_quality_monitor(land(row), warehouse).awaitTermination()
    with pytest.raises(StreamingQueryException):
        monitors.start_quality_monitor(
            land(row, row), make_failing_warehouse(step, warehouse)
        ).awaitTermination()
    monitors.start_quality_monitor(land(row), warehouse).awaitTermination()
    assert rows_of(monitors.HOURLY_QUALITY.read(warehouse).select("row_count")) == [
        (4,)
    ]


def test_job_fails_to_start_when_output_exists_without_checkpoint(warehouse, land):
    warehouse.commit(load_id="feed-quality-0000000000")
    with pytest.raises(RuntimeError, match="checkpoint"):
        monitors.start_quality_monitor(land(line(1, 1)), warehouse)


def test_invoice_report_recovers_from_failure_in_every_batch(
    spark, awkward_dir, warehouse
):
    data = Dataset(spark, awkward_dir)
    for stream, step in zip(
        replay(data.payments, PAYMENTS, slices=2), ["publish", "prepare"]
    ):
        with pytest.raises(StreamingQueryException):
            reports.start_invoice_report_stream(
                stream, make_failing_warehouse(step, warehouse), data.stored()
            ).awaitTermination()
        reports.start_invoice_report_stream(
            stream, warehouse, data.stored()
        ).awaitTermination()
    actual = INVOICE_REPORT.conform(reports.LIVE_INVOICE_REPORT.read(warehouse))
    assert_same_rows(
        actual, DuckDBReference(awkward_dir).result("order_invoice_report")
    )


def test_reports_match_reference_when_batches_are_small_relative_to_history(
    spark, awkward_dir, warehouse, land
):
    data = Dataset(spark, awkward_dir)
    reference = DuckDBReference(awkward_dir)
    payments = rows_of(data.payments)
    for batch in (payments[:10], payments[10:-10], payments[-10:]):
        stream = land(*batch, table=PAYMENTS)
        reports.start_invoice_report_stream(
            stream, warehouse, data.stored()
        ).awaitTermination()
        reports.start_supplier_report_stream(
            stream, warehouse, data.stored()
        ).awaitTermination()
    invoices = reports.LIVE_INVOICE_REPORT.read(warehouse)
    suppliers = reports.LIVE_SUPPLIER_REPORT.read(warehouse)
    assert_same_rows(
        INVOICE_REPORT.conform(invoices), reference.result("order_invoice_report")
    )
    assert_same_rows(
        suppliers.drop("highest_total"), reference.result("stream_supplier_report")
    )


def test_running_query_counts_row_arriving_months_late(warehouse, land):
    january = datetime(2023, 1, 5, 9)
    june = datetime(2023, 6, 5, 9)
    stream = land(line(1, 1, sent_at=january), line(2, 1, sent_at=june))
    query = monitors.start_quality_monitor(stream, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        land(line(3, 1, sent_at=january.replace(minute=59), order_line_amount="1oo"))
        query.processAllAvailable()
    finally:
        query.stop()
    hourly_metrics = monitors.HOURLY_QUALITY.read(warehouse).select(
        "hour_start", "row_count", "repaired_amounts"
    )
    assert_same_rows(hourly_metrics, [(january, 2, 1), (june, 1, 0)])


def test_redelivered_file_is_ingested_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "in box"
    landing_dir.mkdir()
    csv_text = "\r\n".join(
        [
            "ORDER_REF,ORDER_DATE",
            f"{ref(1)},,,,,,,100" + "," * 9,
            "",
            f"{ref(1)}-1" + "," * 16,
            "cut,off",
        ]
    )
    for filenames in (["a+b 100%.csv"], ["a+b 100%.csv", "é.csv"]):
        for filename in filenames:
            (landing_dir / filename).write_text(csv_text)
        loading.stage_files(
            read_line_stream(spark, str(landing_dir)), warehouse
        ).awaitTermination()
    assert_same_rows(
        loading.summarize_staged_files(warehouse),
        [("a+b 100%.csv", 2, 1, 1, 1), ("é.csv", 2, 1, 1, 1)],
    )


def test_compaction_drops_only_superseded_rows(spark, warehouse):
    live_table = LiveTable(
        Table.of("counts", ("key",), key="string", value="bigint"), compact_every=3
    )
    batches = [[("a", 1), (None, 1)], [("a", 2), ("b", 2)], [(None, 3)], [("b", 4)]]
    version_counts = []
    for batch_id, rows in enumerate(batches):
        warehouse.commit(
            live_table.update(
                warehouse, make_dataframe(spark, live_table.table, rows), batch_id
            )
        )
        version_counts.append(warehouse.read(live_table.versions).count())
    assert version_counts == [2, 4, 3, 4]
    assert_same_rows(live_table.read(warehouse), [("a", 2), (None, 3), ("b", 4)])


def test_stored_headers_still_match_after_compaction(warehouse, land, monkeypatch):
    monkeypatch.setattr(
        monitors, "SENT_HEADERS", replace(monitors.SENT_HEADERS, compact_every=2)
    )
    overrides = {"sent_at": datetime(2023, 1, 5, 9)}
    for row in (
        header(1, 1, **overrides),
        header(2, 1, **overrides),
        line(3, 1, **overrides),
    ):
        monitors.start_line_header_matching(land(row), warehouse).awaitTermination()
    assert len(warehouse.folder.children("sent_headers")) == 2
    assert rows_of(
        monitors.LINE_MATCHES.read(warehouse).select("src_seq", "header_count")
    ) == [(3, 2)]


def test_held_rows_are_reprocessed_only_when_batch_references_parent(
    warehouse, land, monkeypatch
):
    loading.start_streaming_migration(
        land(line(1, 1), line(2, 2)), warehouse.create_tables()
    ).awaitTermination()
    processed_seqs = []

    def load_plan_spy(staging, *args):
        processed_seqs.append(
            sorted(seq for (seq,) in rows_of(staging.select("src_seq")))
        )
        return LoadPlan(staging, *args)

    monkeypatch.setattr(loading, "LoadPlan", load_plan_spy)
    loading.start_streaming_migration(land(header(3, 3)), warehouse).awaitTermination()
    held_df = warehouse.read_with_load(loading.HELD_ROWS).select("src_seq", "load")
    assert_same_rows(
        held_df, [(1, "migration-0000000000"), (2, "migration-0000000000")]
    )
    loading.start_streaming_migration(land(header(4, 2)), warehouse).awaitTermination()
    assert processed_seqs == [[3], [2, 4]]
    assert rows_of(warehouse.read(loading.HELD_ROWS).select("src_seq")) == [(1,)]


def test_batch_is_scanned_once_or_twice_when_held_rows_exist(warehouse, land):
    def count_batch_scans(*rows) -> float:
        query = loading.start_streaming_migration(land(*rows), warehouse)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress) / len(
            rows
        )

    # The rows with no supplier or order reference, and the duplicate row, are synthetic.
    warehouse.create_tables()
    assert (
        count_batch_scans(
            header(1, 1, supplier_name=None), line(2, 1), line(3, 2), line(4, 3)
        )
        == 1
    )
    assert (
        count_batch_scans(
            header(5, 2), header(5, 2), line(6, 3, supplier_name=None), {"src_seq": 7}
        )
        == 2
    )
    assert rows_of(warehouse.read(LINES).select("order_parent_ref")) == [(ref(2),)]
    assert_same_rows(
        warehouse.read(loading.HELD_ROWS).select("src_seq"), [(2,), (4,), (6,)]
    )
    expected_rejects = [
        (1, SUPPLIERS.name),
        (1, ORDERS.name),
        (6, SUPPLIERS.name),
        (7, SUPPLIERS.name),
    ]
    assert_same_rows(
        warehouse.read(QUARANTINE).select("src_seq", "target_table"), expected_rejects
    )


@pytest.mark.parametrize(
    "kind, key", [("bigint", "id"), ("string", "format_string('PO%010d', id)")]
)
def test_small_batch_avoids_full_state_scan(spark, warehouse, kind, key):
    live_table = LiveTable(Table.of("state", ("key",), key=kind))
    keys = spark.range(1_000_000).selectExpr("id", f"{key} AS key")
    warehouse.commit(live_table.update(warehouse, keys.repartition(2), 0))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = live_table.read(
            warehouse, keys.filter("id IN (7, 999990, 999991)").select("key")
        )
        assert len(matched_df.collect()) == 3
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 100_000


def test_batch_size_limit_defers_files_without_dropping_them(
    spark, warehouse, land, tmp_path
):
    for index in range(3):
        land(line(index, index))
    stream = read_table_stream(spark, str(tmp_path / "landing"), STAGING, batch_bytes=1)
    loading.start_line_deduplication(
        stream, warehouse, make_dataframe(spark, LINES, [])
    ).awaitTermination()
    seqs, load_ids = zip(
        *rows_of(warehouse.read_with_load(loading.NEW_LINES).select("src_seq", "load"))
    )
    assert sorted(seqs) == [0, 1, 2] and len(set(load_ids)) == 3


def test_file_stream_handles_line_with_too_many_columns(spark, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / ("n" * 250)).write_text(
        "x," * 21_000 + f"\n{ref(1)}-1" + "," * 16
    )
    loading.stage_files(
        read_line_stream(spark, str(tmp_path / "in")), warehouse
    ).awaitTermination()
    assert_same_rows(
        loading.summarize_staged_files(warehouse), [("n" * 250, 1, 1, 0, 1)]
    )
