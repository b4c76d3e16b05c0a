"""CSV exports read back exactly, with columns bound by header name."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.plans import refresh
from basketry.sources.csv import choose_delimiter, read_csv_export
from basketry.sources.exports import read_export


@pytest.mark.parametrize("table", ["order_lines", "order_headers"])
def test_csv_round_trip(spark, odd_dir, tmp_path, table):
    original = read_export(spark, odd_dir, table)
    path = str(tmp_path / f"{table}_csv")
    original.write.csv(path, header=True, quote='"', escape='"', emptyValue='""',
                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                       timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    back = read_csv_export(spark, path, table)
    assert back.schema == original.schema
    # An empty field is null, quoted or not.
    expected = original.replace("", None)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, expected.collect()))


def test_header_binds_by_name_with_semicolons(spark, tmp_path):
    # Made-up export: reordered, lower-case header, semicolons, an extra column.
    text = ('sku;NAME;id;order_id;quantity;price;gift_card;note\n'
            '007;"Mug; 12"" tall";1;10;2;4.50;true;x\n'
            '7;Pen;2;10;100000;100000;false;\n')
    path = tmp_path / "items.csv"
    path.write_text(text)
    df = read_csv_export(spark, str(path), "order_lines")
    rows = {r["id"]: r for r in df.collect()}
    assert rows[1]["sku"] == "007" and rows[2]["sku"] == "7"
    assert rows[1]["name"] == 'Mug; 12" tall'
    assert dict(df.dtypes)["quantity"] == "bigint"
    assert rows[2]["quantity"] * rows[2]["price"] == 10_000_000_000
    assert "note" in df.columns


def test_delimiter_choice():
    assert choose_delimiter("ID;ORDER_ID;NAME") == ";"
    assert choose_delimiter("ID\tNAME") == "\t"
    assert choose_delimiter("ID") == ","


def test_ragged_row_fails_the_load(spark, tmp_path):
    # Made-up broken file: the second row has a field too many.
    path = tmp_path / "bad.csv"
    path.write_text("id,email\n1,a@x.test\n2,b@x.test,extra\n")
    with pytest.raises(Exception):
        read_csv_export(spark, str(path), "shoppers").collect()


def test_float_formatted_keys_and_header_only(spark, tmp_path):
    # Made-up exports: a key written as 12.0, and a file with only its header.
    orders = tmp_path / "orders.csv"
    orders.write_text("ID,CUSTOMER__ID,TOTAL_PRICE_USD,CANCELLED_AT\n7,12.0,5.00,\n")
    row = read_csv_export(spark, str(orders), "order_headers").first()
    assert (row["id"], row["customer__id"], row["cancelled_at"]) == (7, 12, None)
    empty = tmp_path / "empty.csv"
    empty.write_text("ID,ORDER_ID,NAME,SKU,PRICE,QUANTITY,GIFT_CARD\n")
    df = read_csv_export(spark, str(empty), "order_lines")
    assert df.count() == 0 and dict(df.dtypes)["quantity"] == "bigint"


def test_non_numeric_key_fails_the_load(spark, tmp_path):
    # Made-up broken export: a customer id that is not a number.
    path = tmp_path / "customers.csv"
    path.write_text("ID,EMAIL\nabc,a@x.test\n")
    with pytest.raises(Exception):
        read_csv_export(spark, str(path), "shoppers").collect()


def test_quoted_line_break_with_multi_line(spark, tmp_path):
    # Made-up export: one item name spans two physical lines inside quotes.
    path = tmp_path / "items.csv"
    path.write_text('ID,ORDER_ID,NAME,SKU,PRICE,QUANTITY,GIFT_CARD\n'
                    '1,10,"Mug\nlarge",KIT-1,2.50,2,false\n')
    rows = read_csv_export(spark, str(path), "order_lines", multi_line=True).collect()
    assert len(rows) == 1 and rows[0]["name"] == "Mug\nlarge"


def test_refresh_from_csv_keeps_all_rows_and_line_breaks(spark, odd_dir, tmp_path):
    # Made-up names and addresses with line breaks, quotes and texts that only look empty.
    texts = ['Mug\nlarge', 'a\r\nb', 'say ""hi""', '"', 'x,y', ' ', 'NULL', '007', 'Äé', '', None]
    tables = {name: read_export(spark, odd_dir, name) for name in ("shoppers", "order_headers", "order_lines")}
    odd = F.get(F.array(*map(F.lit, texts)), F.pmod(F.xxhash64("id", "created_at"), F.lit(len(texts))).cast("int"))
    tables["shoppers"] = tables["shoppers"].withColumn("email", odd).withColumn("tags", F.to_json("tags"))
    tables["order_headers"] = tables["order_headers"].withColumn("note", odd)
    for name, df in tables.items():
        df.write.csv(str(tmp_path / name), header=True, quote='"', escape='"', quoteAll=True, nullValue="",
                     emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                     timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    paths = [str(tmp_path / name) for name in tables]
    result = refresh.refresh_from_csv(spark, *paths, database="from_csv")
    assert len(result.row_counts) == 9
    for name, table in zip(tables, ("customers", "orders", "items")):
        assert result.row_counts[table] == tables[name].count()
        stored, expected = spark.table(f"from_csv.{table}"), tables[name].replace("", None)
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, expected.collect()))

    # Made-up broken delivery: the items file lacks its price column.
    (tmp_path / "bad.csv").write_text("ID,ORDER_ID,NAME,SKU,QUANTITY,GIFT_CARD\n1,1,a,b,1,true\n")
    with pytest.raises(ValueError, match="price"):
        refresh.refresh_from_csv(spark, *paths[:2], str(tmp_path / "bad.csv"), database="from_csv")
    assert spark.table("from_csv.items").count() == result.row_counts["items"]
