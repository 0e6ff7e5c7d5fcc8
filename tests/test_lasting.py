"""Components, merges that stop midway, CSV files and published datasets."""

from __future__ import annotations

import csv
import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import raw_frame, raw_row
from orderlens import jobs
from orderlens.operators import approx, models
from orderlens.operators.cleaning import clean_orders
from orderlens.operators.graph import connected_components
from orderlens.plans import datasets, merge
from orderlens.schema import DISPLAY_NAMES
from orderlens.session import checkpoint_dir
from orderlens.sources import order_files, order_messages, tables

HEADER = ",".join(DISPLAY_NAMES)


def order_line(order_id, quantity="1", name="Ann"):
    return f"{order_id},2024-01-02,{name},North,Alton,Books,Fiction,Tales,{quantity},10.00,0,10.00,2.00,Card"


def delivery(name, day, *lines):
    return [(name, i, dt.datetime(2024, 2, day), line) for i, line in enumerate((HEADER, *lines), 1)]


def lines_frame(spark, *deliveries):
    return spark.createDataFrame([r for d in deliveries for r in d], "file_name string, line_number int, delivered_at timestamp, line string")


def test_a_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


def test_merge_survives_a_stop_before_its_commit(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    merge.apply_order_files(lines_frame(spark, delivery("a", 1, order_line(1), order_line(2_000_001))), store)
    more = lines_frame(spark, delivery("b", 2, order_line(1, name="Abe"), order_line(3)))
    with monkeypatch.context() as patch:
        patch.setattr(merge, "_stored", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge.apply_order_files(more, store)
    assert sorted(r.order_id for r in merge.read_merged_orders(spark, store).collect()) == [1, 2_000_001]
    merge.apply_order_files(more, store)
    assert merge.apply_order_files(more, store) is None
    merged = {r.order_id: r.customer_name for r in merge.read_merged_orders(spark, store).collect()}
    assert merged == {1: "Abe", 3: "Ann", 2_000_001: "Ann"}


def test_a_file_delivered_again_adds_its_rows_however_runs_fall(spark, tmp_path):
    first, second = delivery("a", 1, order_line(1)), delivery("a", 2, order_line(2))
    merge.apply_order_files(lines_frame(spark, first, second), str(tmp_path / "one"))
    for part in (first, second):
        merge.apply_order_files(lines_frame(spark, part), str(tmp_path / "two"))
    ids = [sorted(r.order_id for r in merge.read_merged_orders(spark, str(tmp_path / s)).collect()) for s in ("one", "two")]
    assert ids == [[1, 2], [1, 2]]


def test_only_a_missing_table_counts_as_none(spark, tmp_path):
    assert tables.read_if_written(spark, str(tmp_path / "nothing")) is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        tables.read_if_written(spark, str(tmp_path / "empty"))


def test_csv_folder_and_strict_numbers(spark, tmp_path):
    (tmp_path / "in" / "sub dir").mkdir(parents=True)
    text = "\n".join((HEADER, order_line(1), order_line(2, "3\r"), order_line(4, "x"), order_line(5), order_line(5))) + "\n"
    (tmp_path / "in" / "sub dir" / "a+b%20.csv").write_bytes(text.encode())
    rows = order_files.import_csv_folder(spark, str(tmp_path / "in")).collect()
    assert sorted((r.order_id, r.file_name) for r in rows) == [(i, "sub dir/a+b%20.csv") for i in (1, 5, 5)]
    assert sorted(r.reason for r in order_files.rejected_csv_lines(spark, str(tmp_path / "in")).collect()) == ["bad quantity"] * 2
    message = spark.createDataFrame(
        [(0, 0, dt.datetime(2024, 1, 1), None, json.dumps({"order_id": "12\n"}))],
        "stream_partition int, stream_offset long, published_at timestamp, message_key string, payload string",
    )
    assert order_messages.load_order_messages(message).count() == 0


def test_exported_csv_keeps_every_value(spark, tmp_path):
    values = [("tab\t", "a"), (' "quoted", with comma', "b"), ("two\nlines", "c"), ("", "d"), (None, "e")]
    counts = datasets.export_datasets({"made": spark.createDataFrame(values, "x string, y string")}, str(tmp_path), "csv")
    assert counts.first().row_count == len(values)
    found = []
    for part in (tmp_path / "made").glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            found += list(csv.reader(file))[1:]
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [(x or "", y) for x, y in values]


def test_published_datasets_are_seen_by_other_sessions(spark, tmp_path):
    for n in (2, 3):
        made = {"vw_made": spark.createDataFrame([(i, None) for i in range(n)], "a int, b string")}
        datasets.publish_tables(made, str(tmp_path))
        seen = {tuple(r) for r in datasets.published_columns(spark, ["vw_made"]).collect()}
        assert seen == {("vw_made", "a", n, n), ("vw_made", "b", n, 0)}
    spark.sql("DROP TABLE vw_made")


def test_publishing_writes_the_clean_orders_once(spark, small_dir, tmp_path):
    def kept():
        return {p.name for p in Path(checkpoint_dir(spark).removeprefix("file:")).glob("orderlens-clean-*")}

    before = kept()
    seen = {r.view_name: r.row_count for r in jobs.publish_lasting_views(spark, small_dir, str(tmp_path)).collect()}
    assert seen["vw_ecommerce_sales_clean"] == jobs.clean_table(spark, small_dir).count()
    assert len(list((tmp_path / "vw_ecommerce_sales_clean").iterdir())) == 1
    assert kept() == before
    for view in datasets.VIEW_NAMES:
        spark.sql(f"DROP TABLE {view}")


def test_short_history_has_a_real_forecast_and_exact_customers(spark):
    rows = [raw_row(i, f"2024-{1 + i % 3:02d}-05", f"C{i}", 1, 10, 0, 10, 2) for i in range(1, 1501)]
    clean = clean_orders(raw_frame(spark, rows))
    forecast = models.next_month_revenue_forecast(clean).first()
    assert (forecast.forecast_month, float(forecast.forecast_net_revenue)) == ("2024-04", 5000.0)
    assert {r.approx_customers for r in approx.approx_customers_by_month(clean).collect()} == {500}
