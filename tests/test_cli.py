"""Test the CLI end to end, from warehouse initialization to report export."""

import csv

from orderloom.cli import main
from orderloom.schema import FEED_COLUMNS
from tests.feeds import header, line, ref
from tests.support import rows_of, write_dataset


def test_end_to_end_workflow(spark, tmp_path, capsys):
    data_dir = write_dataset(
        tmp_path / "data", order_staging=[header(1, 1), line(2, 1), line(3, 2)]
    )
    warehouse = str(tmp_path / "warehouse")
    staging_path = f"{data_dir}/order_staging.parquet"
    output_path = str(tmp_path / "saved")

    assert main(["init", warehouse]) == 0
    assert main(["load", warehouse, staging_path, "--strict"]) == 1
    assert "was refused" in capsys.readouterr().err
    assert main(["load", warehouse, staging_path]) == 0
    assert "rows_added" in capsys.readouterr().out
    assert main(["report", warehouse, "--position", "1", "--start", "2022-03-01"]) == 0
    assert main(["export", warehouse]) == 0
    assert main(["query", "reconcile_orders", warehouse, "--save", output_path]) == 0

    (report_csv,) = (tmp_path / "warehouse/exports/order_invoice_report").glob("*.csv")
    assert (
        report_csv.read_text().splitlines()[1]
        == '1,MAR-2022,Acme Ltd,"     1,000.00",Open,INV_1,       100.00,OK'
    )
    assert rows_of(spark.read.parquet(output_path).select("total_gap")) == [(900,)]
    (details_csv,) = (tmp_path / "warehouse/exports/purchase_order_details").glob(
        "*.csv"
    )
    assert (
        details_csv.read_text().splitlines()[1]
        == '1,2022-03-05,Acme Ltd,"     1,000.00",Open,INV_1,100,Paid'
    )


def test_batches_can_reuse_a_file_name(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    assert main(["init", warehouse]) == 0
    for order_number, month in enumerate(["april", "may", "may"]):
        (tmp_path / month).mkdir(exist_ok=True)
        with (tmp_path / month / "orders.csv").open("w", newline="") as file:
            csv.DictWriter(file, FEED_COLUMNS, extrasaction="ignore").writerow(
                header(1, order_number)
            )
        assert main(["load", warehouse, str(tmp_path / month), "--csv"]) == 0
    orders = spark.read.parquet(f"{warehouse}/purchase_orders").select("order_ref")
    assert sorted(rows_of(orders)) == [(ref(0),), (ref(1),), (ref(2),)]


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    )
    assert "invoices" in descriptions["order_invoice_report"]
