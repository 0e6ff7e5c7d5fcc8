"""The change log of the merged order table, against a replay of every delivery."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from orderlens.operators.cleaning import clean_orders
from orderlens.plans import merge
from orderlens.schema import RAW_COLUMNS
from orderlens.sources.tables import read_order_file_lines

HEADER = (
    "Order ID,Order Date,Customer Name,Region,City,Category,Sub-Category,Product Name,"
    "Quantity,Unit Price,Discount,Sales,Profit,Payment Mode"
)


def _line(order_id, date, name, profit, mode="Card"):
    return f"{order_id},{date},{name},North,Alton,Books,Fiction,Tales,1,10.00,0,10.00,{profit},{mode}"


# Deliveries are made up for the test: (file, delivered at, data lines).
DELIVERIES = [
    ("a.csv", "2024-01-05 08:00:00", [_line(1, "2024-01-03", "Ann", "2.00"), _line(2, "2024-01-03", "Bob", "1.00"), "broken"]),
    ("b.csv", "2024-01-06 08:00:00", [_line(1, "2024-01-04", "Ann", "9.00"), _line(3, "2024-01-05", "Cy", "1.00")]),
    ("c.csv", "2024-01-06 08:00:00", [_line(1, "2024-01-02", "Ann", "3.00"), _line(1, "2024-01-02", "Ann", "2.50")]),
    ("a.csv", "2024-01-07 08:00:00", [_line(1, "2024-01-03", "Ann", "2.00"), _line(2, "2024-01-03", "Bob", "1.00")]),
    ("d.csv", "2024-01-08 08:00:00", [_line(2, "2024-01-03", " Bob", "1.00"), _line(3, "2024-01-05", "Cy", "1.00", "Bank")]),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (name, number, at, text)
        for name, at, data in DELIVERIES
        for number, text in enumerate([HEADER, *data], start=1)
    ]
    frame = spark.createDataFrame(rows, "file_name string, line_number int, delivered_at string, line string")
    return frame.withColumn("delivered_at", F.to_timestamp("delivered_at")).checkpoint()


def _replayed(lines):
    """Changes found by building the whole clean table again after every delivery."""
    parsed = merge.parse_deliveries(lines).filter(F.col("reason").isNull()).checkpoint()
    deliveries = sorted((r.delivered_at, r.file_name) for r in lines.select("delivered_at", "file_name").distinct().collect())
    before, changes = {}, []
    for at, name in deliveries:
        so_far = parsed.filter(F.struct("delivered_at", "file_name") <= F.struct(F.lit(at), F.lit(name)))
        now = {r.order_id: r for r in clean_orders(so_far.select(*RAW_COLUMNS)).collect()}
        for order_id, row in now.items():
            old = before.get(order_id)
            if row != old:
                values = [x for c in merge.LOGGED_COLUMNS for x in (old and old[c], row[c])]
                changes.append((name, at, order_id, "update" if old else "insert", *values))
        before = now
    return changes


def _logged(spark, store):
    return sorted(map(tuple, merge.order_changes(spark, store).drop("turn").collect()), key=repr)


def test_log_equals_a_replay_of_every_delivery(spark, lines):
    store = tempfile.mkdtemp(prefix="changes-test-")
    merge.apply_order_files(lines, store)
    logged = _logged(spark, store)
    assert logged == sorted(_replayed(lines), key=repr)
    # The repeated file and the later date change nothing; a new payment method is logged though its column is not shown.
    assert [(r[0], r[2], r[3]) for r in sorted(logged, key=lambda r: (r[1], r[0], r[2]))] == [
        ("a.csv", 1, "insert"), ("a.csv", 2, "insert"), ("b.csv", 3, "insert"), ("c.csv", 1, "update"), ("d.csv", 3, "update")]


def test_log_in_nightly_runs_equals_one_run(spark, lines):
    whole, nightly = tempfile.mkdtemp(prefix="changes-test-"), tempfile.mkdtemp(prefix="changes-test-")
    merge.apply_order_files(lines, whole)
    for day in ("2024-01-06", "2024-01-07", "2024-01-09", "2024-01-09"):
        merge.apply_order_files(lines.filter(F.col("delivered_at") < F.lit(day)), nightly)
    assert _logged(spark, nightly) == _logged(spark, whole)


def test_a_stopped_run_is_logged_once_when_repeated(spark, lines, monkeypatch):
    store = tempfile.mkdtemp(prefix="changes-test-")
    first = lines.filter(F.col("delivered_at") < F.lit("2024-01-06"))
    merge.apply_order_files(first, store)
    known = _logged(spark, store)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        # The run stops after its changes are written, before the orders and the ledger are.
        patch.setattr(merge, "deduplicate_orders", stop)
        with pytest.raises(KeyboardInterrupt):
            merge.apply_order_files(lines, store)
    assert _logged(spark, store) == known
    merge.apply_order_files(lines, store)
    assert _logged(spark, store) == sorted(_replayed(lines), key=repr)


def test_changes_follow_each_other_up_to_the_final_table(spark, small_dir):
    store = tempfile.mkdtemp(prefix="changes-test-")
    merge.apply_order_files(read_order_file_lines(spark, small_dir), store)
    by_order = {}
    for r in merge.order_changes(spark, store).collect():
        by_order.setdefault(r.order_id, []).append(r)
    final = {r.order_id: r for r in merge.read_merged_orders(spark, store).collect()}
    assert by_order.keys() == final.keys()
    for order_id, changes in by_order.items():
        changes.sort(key=lambda r: (r.delivered_at, r.file_name))
        assert [c.change_type for c in changes] == ["insert"] + ["update"] * (len(changes) - 1)
        for c in merge.LOGGED_COLUMNS:
            news = [r[f"new_{c}"] for r in changes]
            assert [r[f"old_{c}"] for r in changes] == [None, *news[:-1]]
            assert news[-1] == final[order_id][c]


def test_no_deliveries_give_an_empty_log(spark):
    store = tempfile.mkdtemp(prefix="changes-test-")
    assert rows_of(merge.order_changes(spark, store)) == []
