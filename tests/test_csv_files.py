"""CSV exports of sales; all texts are made up for the tests."""

from __future__ import annotations

import gzip
from datetime import date, datetime, timezone

import pytest

from ganache.plans.reports import import_sales
from ganache.sources.schemas import PURCHASES

HEADER = "order_id,line_no,order_date,customer_id,product_id,store_id,quantity,discount,revenue,cost,profit,ingested_at\n"


def line(order: str, customer: str = "C1", store: str = "S001", at: str = "2024-03-01T10:20:30.123456Z") -> str:
    return f"{order},1,2024-02-29,{customer},P0001,{store},-2,0.15,-10.1,4,0.1,{at}\n"


def rows_of(spark, folder) -> dict:
    return {row["order_id"]: row for row in import_sales(spark, f"file://{folder}", f"file://{folder}/clean").collect()}


def test_texts_come_back_exactly(spark, tmp_path):
    texts = {"O1": "a,b", "O2": 'say ""hi""', "O3": "two\r\nlines\n", "O4": "  blanks ", "O5": "NA", "O6": "null",
             "O7": "Zürich 日本", "O8": "back\\slash\\", "O9": "#no comment"}
    text = HEADER + "".join(line(order, f'"{value}"') for order, value in texts.items()) + line("O10", "", '""')
    (tmp_path / "sales.csv.gz").write_bytes(gzip.compress((text + line("O1", '"a,b"')).encode()))
    rows = rows_of(spark, tmp_path)
    assert {order: row["customer_id"] for order, row in rows.items()} == {
        order: value.replace('""', '"') for order, value in texts.items()} | {"O10": None}
    assert rows["O10"]["store_id"] is None
    assert (rows["O1"]["order_date"], rows["O1"]["quantity"], rows["O1"]["discount"]) == (date(2024, 2, 29), -2, 0.15)


def test_timestamps_are_the_same_instants_in_any_time_zone(spark, tmp_path):
    stamps = ["2024-03-01T10:20:30.123456Z", "2024-03-01T12:20:30.123456+02:00", "2024-03-01T10:20:30.123456"]
    (tmp_path / "sales.csv").write_text(HEADER + "".join(line(f"O{i}", at=at) for i, at in enumerate(stamps)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = import_sales(spark, f"file://{tmp_path}", f"file://{tmp_path}/clean")
        found = {row[0] for row in table.selectExpr("unix_micros(ingested_at)").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {int(datetime(2024, 3, 1, 10, 20, 30, tzinfo=timezone.utc).timestamp()) * 10**6 + 123456}


def test_the_plain_export_is_used_if_it_exists(spark, tmp_path):
    (tmp_path / "sales.csv.gz").write_bytes(gzip.compress((HEADER + line("old")).encode()))
    assert set(rows_of(spark, tmp_path)) == {"old"}
    (tmp_path / "sales.csv").write_text(HEADER + line("new"))
    assert set(rows_of(spark, tmp_path)) == {"new"}


def test_wrong_columns_and_broken_lines_are_errors(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(HEADER.replace("store_id", "shop") + line("O1"))
    with pytest.raises(Exception, match="shop"):
        rows_of(spark, tmp_path)
    (tmp_path / "sales.csv").write_text(HEADER + line("O1").replace("-2", "two"))
    with pytest.raises(Exception, match="two|MALFORMED"):
        rows_of(spark, tmp_path)


def test_an_export_without_rows(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(HEADER)
    table = import_sales(spark, f"file://{tmp_path}", f"file://{tmp_path}/clean")
    assert table.count() == 0 and table.columns == PURCHASES.names
