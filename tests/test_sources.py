"""Parsing delivered CSV lines and order messages, including malformed input."""

import datetime as dt
from decimal import Decimal

from orderlens.sources import order_files, order_messages

HEADER = "Order ID,Order Date,Customer Name,Region,City,Category,Sub-Category,Product Name,Quantity,Unit Price,Discount,Sales,Profit,Payment Mode"
T1 = dt.datetime(2024, 3, 1, 10, 0)
T2 = dt.datetime(2024, 3, 2, 10, 0)


def lines_frame(spark, files):
    rows = []
    for name, delivered, lines in files:
        rows += [(name, i + 1, delivered, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_number int, delivered_at timestamp, line string")


def test_csv_lines_parse_with_quarantine(spark):
    # File contents are made up for the test.
    files = [
        (
            "a.csv",
            T1,
            [
                HEADER + "\r",
                '1,2024-01-15, Ann Lee ,North,Alton,Books,Fiction,"Tales, Vol. 1",2,50.00,10,90.00,9.00,Net Banking\r',
                '2,2024-01-16,"Bo ""B"" Li",North,Alton,Books,Fiction,Plain,1,5,0,5,-1,Card',
                ",2024-01-17,Cy,North,Alton,Books,Fiction,Plain,1,5,0,5,1,",
                "",
                "3,17/01/2024,Di,North,Alton,Books,Fiction,Plain,1,5,0,5,1,Card",
                "4,2024-01-18,Ed,North,Alton,Books,Fiction,Plain,1,5,20%,4,1,Card",
                "5,2024-01-18,Flo,North,Alton,Books,Fiction,Plain,1,5,0,5",
                "6,2024-01-18,Gus,North,Alton,Books,Fiction,Plain,three,5,0,5,1,Card",
                '7,2024-01-18,Hal,North,Alton,Books,Fiction,Pl"ain,1,5,0,5,1,Card',
                "8,2024-01-18,Ivy,North,Alton,Books,Fiction,Plain,1,\"1,234.50\",0,5,1,Card",
                "9,2024-01-18,Jo,North,Alton,Books,Fiction,Plain,1,5.123,0,5,1,Card",
            ],
        ),
        (
            "b.csv",
            T1,
            ["\ufeffsub category,ORDER ID,Order Date,Customer Name,Region,City,Category,Product Name,Quantity,Unit Price,Discount,Sales,Profit,Payment Mode",
             "Fiction,10,2024-02-01,Kai,South,Bree,Books,Plain,1,5,0,5,1,Card"],
        ),
        ("b.csv", T2, ["\ufeffsub category,ORDER ID,Order Date,Customer Name,Region,City,Category,Product Name,Quantity,Unit Price,Discount,Sales,Profit,Payment Mode",
                        "Fiction,10,2024-02-01,Kai,South,Bree,Books,Plain,1,5,0,5,1,Card"]),
        ("c.csv", T1, ["Order ID,Order Date,Customer Name", "11,2024-02-01,Lu"]),
    ]
    lines = lines_frame(spark, files)
    loaded = {r.order_id: r for r in order_files.load_order_files(lines).collect()}
    assert set(loaded) == {1, 2, None, 10}
    assert loaded[1].customer_name == " Ann Lee " and loaded[1].product_name == "Tales, Vol. 1"
    assert loaded[1].unit_price == Decimal("50.00") and loaded[1].payment_mode == "Net Banking"
    assert loaded[2].customer_name == 'Bo "B" Li'
    assert loaded[None].payment_mode is None
    assert loaded[10].sub_category == "Fiction" and loaded[10].file_name == "b.csv"
    reasons = {r.line_number: r.reason for r in order_files.rejected_file_lines(lines).filter("file_name = 'a.csv'").collect()}
    assert reasons == {
        6: "bad order_date",
        7: "bad discount",
        8: "wrong field count",
        9: "bad quantity",
        10: "bad quoting",
        11: "bad unit_price",
        12: "bad unit_price",
    }
    recon = {r.file_name: r for r in order_files.load_reconciliation(lines).collect()}
    assert (recon["a.csv"].data_lines, recon["a.csv"].loaded_rows, recon["a.csv"].rejected_lines) == (10, 3, 7)
    assert recon["b.csv"].deliveries == 2 and recon["b.csv"].loaded_rows == 1
    assert recon["c.csv"].header_ok is False and recon["c.csv"].loaded_rows == 0


def test_messages_parse_with_quarantine(spark):
    # Payloads are made up for the test.
    base = '"order_date": "2024-01-15", "customer_name": "Ann", "quantity": 2, "unit_price": "50.00", "discount": 10, "sales": "90", "profit": "9.00"'
    payloads = [
        '{"order_id": 1, ' + base + ', "channel": "web"}',
        '{"order_id": "2", ' + base + ', "region": "S\\u00f8r"}',
        '{"order_id": 3, ' + base,
        '{"order_id": "x3", ' + base + "}",
        '{"order_id": 4, ' + base.replace('"quantity": 2', '"quantity": "2"') + "}",
        '{"order_id": 5, ' + base.replace('"customer_name": "Ann"', '"customer_name": 7') + "}",
        '{"order_id": 6, ' + base.replace('"sales": "90"', '"sales": "90.123"') + "}",
        "[1, 2]",
        '{"order_id": 7, "region": null}',
    ]
    rows = [(0, i, dt.datetime(2024, 1, 16), None, p) for i, p in enumerate(payloads)]
    msgs = spark.createDataFrame(rows, "stream_partition int, stream_offset bigint, published_at timestamp, message_key string, payload string")
    loaded = {r.stream_offset: r for r in order_messages.load_order_messages(msgs).collect()}
    assert set(loaded) == {0, 1, 8}
    assert loaded[1].order_id == 2 and loaded[1].region == "Sør"
    assert loaded[0].discount == Decimal("10.00") and loaded[0].sales == Decimal("90.00")
    assert loaded[8].customer_name is None and loaded[8].region is None
    reasons = {r.stream_offset: r.reason for r in order_messages.rejected_messages(msgs).collect()}
    assert reasons == {
        2: "invalid json",
        3: "bad order_id",
        4: "bad quantity",
        5: "bad customer_name",
        6: "bad sales",
        7: "not an object",
    }
