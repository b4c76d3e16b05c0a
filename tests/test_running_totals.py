"""Hour-bucketed running totals agree with a plain sorted running sum."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.operators.running import running_totals

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up orders: a few customers, one of them holding most rows; times fall
# on and around hour boundaries, some totals are null, some times repeat.
ROW = st.tuples(
    st.sampled_from([1, 1, 1, 1, 2, 3]),
    st.integers(min_value=0, max_value=6 * 3600).map(
        lambda s: BASE + dt.timedelta(seconds=(s // 1800) * 1800 if s % 3 == 0 else s)),
    st.one_of(st.none(), st.integers(min_value=-500, max_value=5000).map(
        lambda c: decimal.Decimal(c).scaleb(-2))))


def _expected(rows):
    out = {}
    by_key = {}
    for n, (key, ts, value) in enumerate(rows):
        by_key.setdefault(key, []).append((ts, n, value))
    for items in by_key.values():
        items.sort(key=lambda x: (x[0], x[1]))
        running = None
        for seq, (ts, n, value) in enumerate(items, start=1):
            if value is not None:
                running = value if running is None else running + value
            out[n] = (seq, running)
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=60))
def test_running_totals_match_sorted_sum(spark, rows):
    df = spark.createDataFrame([(k, ts, v, n) for n, (k, ts, v) in enumerate(rows)],
                               "key BIGINT, ts TIMESTAMP, value DECIMAL(18,2), n BIGINT")
    got = {r["n"]: (r["seq"], r["running_sum"])
           for r in running_totals(df, "key", "ts", "n", "value").collect()}
    assert got == _expected(rows)
