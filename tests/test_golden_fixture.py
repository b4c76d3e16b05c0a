"""A small hand-checked shop loaded from CSV through the full refresh.

All rows below are made up for the test. They pin down: reports reading
raw tables, whole-SKU categories, composite group keys, repeated keys
multiplying sums but not distinct counts, null groups and null sums,
cancelled and orphan rows vanishing, gift cards and refunds counting, and
tie-breaking on the group keys.
"""

from __future__ import annotations

import decimal

import pytest

from basketry.plans.refresh import refresh_from_csv
from basketry.sources.catalog import replace_table
from basketry.sources.csv import read_csv_export

CUSTOMERS = """ID,EMAIL
1,a@example.com
2,b@example.com
3,
4,d@example.com
4,d@example.com
,ghost@example.com
5,e@example.com
6,f@example.com
7,g@example.com
8,h@example.com
"""

ORDERS = """ID,CUSTOMER__ID,TOTAL_PRICE_USD,CANCELLED_AT
101,1,30.00,
102,1,20.00,
103,2,50.00,
,2,5.00,
104,5,99.00,2024-03-01 10:00:00
105,3,55.00,
106,,15.00,
107,4,10.00,
108,7,,
109,99,8.00,
109,99,8.00,
,8,12.00,
"""

ITEMS = """ID,ORDER_ID,NAME,SKU,PRICE,QUANTITY,GIFT_CARD
1,101,Mug,KIT-1,10.00,3,false
2,102,Mug,KIT-1,10.00,2,false
3,103,"Mug, 12"" tall",KIT-1,25.00,2,false
4,104,Lamp,HOM-1,99.00,1,false
5,105,Gift card,,55.00,1,true
6,106,Pen,OFF-1,5.00,3,false
7,107,Pen,OFF-1,5.00,2,
,101,Pad,OFF-2,4.00,1,false
9,,Pad,OFF-2,4.00,9,false
10,999,Pad,OFF-2,4.00,7,false
11,108,Sample,PRO-1,,1,false
12,109,Clip,OFF-3,8.00,1,false
13,102,Refund,ADJ-1,6.00,-1,false
"""

D = decimal.Decimal


@pytest.fixture(scope="module")
def shop_files(tmp_path_factory):
    root = tmp_path_factory.mktemp("shop")
    paths = {}
    for name, text in (("customers", CUSTOMERS), ("orders", ORDERS), ("items", ITEMS)):
        path = root / f"{name}.csv"
        path.write_text(text)
        paths[name] = str(path)
    return paths


def _rows(spark, name, database):
    return [tuple(r) for r in spark.table(f"{database}.{name}").collect()]


def test_views_follow_reloads_and_snapshot_waits(spark, shop_files, tmp_path):
    db = "golden_reload"
    refresh_from_csv(spark, shop_files["customers"], shop_files["orders"],
                     shop_files["items"], database=db, preview_rows=0)
    more = tmp_path / "orders2.csv"
    more.write_text(ORDERS + "110,1,40.00,\n")
    replace_table(read_csv_export(spark, str(more), "order_headers"), db, "orders")
    assert spark.table(f"{db}.orders").count() == 13
    assert spark.table(f"{db}.cleaned_orders").count() == 10
    top = spark.table(f"{db}.most_purchased_customers").first()
    assert (top["customer_id"], top["order_count"]) == (1, 3)
    extra = tmp_path / "customers2.csv"
    extra.write_text(CUSTOMERS + "9,i@example.com\n")
    replace_table(read_csv_export(spark, str(extra), "shoppers"), db, "customers")
    assert spark.table(f"{db}.customers").count() == 11
    assert spark.table(f"{db}.cleaned_customers").count() == 8
