"""Sketch-based and basket jobs checked against exact brute-force answers."""

from __future__ import annotations


import pytest

from basketry import jobs
from tests.oracle import duck

SCALES = ["mid", "odd"]


def _source(scale, mid_dir, odd_dir):
    return mid_dir if scale == "mid" else odd_dir


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_customers_within_five_percent(spark, mid_dir, odd_dir, scale):
    src = _source(scale, mid_dir, odd_dir)
    got = {r["month"]: r["customers_est"]
           for r in jobs.approx_distinct_customers_by_month(spark, src).collect()}
    exact = dict(duck(src).execute("""
        SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE),
               COUNT(DISTINCT customer__id)
        FROM order_headers WHERE cancelled_at IS NULL AND customer__id IS NOT NULL
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n
    again = {r["month"]: r["customers_est"]
             for r in jobs.approx_distinct_customers_by_month(spark, src).collect()}
    assert again == got


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_error(spark, mid_dir, odd_dir, scale):
    src = _source(scale, mid_dir, odd_dir)
    rows = jobs.approx_order_total_quantiles(spark, src).collect()
    totals = {}
    for month, total in duck(src).execute("""
            SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE),
                   total_price_usd
            FROM order_headers WHERE cancelled_at IS NULL AND total_price_usd IS NOT NULL
            """).fetchall():
        totals.setdefault(month, []).append(total)
    assert {r["month"] for r in rows} == set(totals)
    for r in rows:
        values = sorted(totals[r["month"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate must be a value of the month"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bounds(spark, mid_dir, odd_dir, scale):
    src = _source(scale, mid_dir, odd_dir)
    got = {r["SKU"]: r["lines_est"] for r in jobs.approx_heavy_hitter_skus(spark, src).collect()}
    counts = dict(duck(src).execute(
        "SELECT sku, COUNT(*) FROM order_lines WHERE sku IS NOT NULL GROUP BY sku").fetchall())
    n = sum(counts.values())
    for sku, c in counts.items():
        if c >= 0.01 * n:
            assert sku in got
        if c < 0.005 * n:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - counts[sku]) <= 0.005 * n


def _baskets(src):
    rows = duck(src).execute("""
        SELECT l.order_id, l.sku FROM order_lines l
        WHERE l.sku IS NOT NULL AND l.order_id IN
          (SELECT id FROM order_headers WHERE cancelled_at IS NULL AND id IS NOT NULL)
        """).fetchall()
    baskets = {}
    for oid, sku in rows:
        baskets.setdefault(oid, set()).add(sku)
    return list(baskets.values())


def _brute_force_itemsets(baskets):
    """Exact level-wise counting over basket-id sets (a set can only be
    frequent if all its subsets are)."""
    t = len(baskets)
    min_count = max(-(-t // 1000), 5)
    tids = {}
    for n, b in enumerate(baskets):
        for item in b:
            tids.setdefault(item, set()).add(n)
    frequent = {}
    kept = {(i,): ids for i, ids in tids.items() if len(ids) >= min_count}
    size = 1
    while kept:
        frequent.update({c: len(ids) for c, ids in kept.items()})
        size += 1
        items = sorted({i for c in kept for i in c})
        nxt = {}
        for c, ids in kept.items():
            for i in items:
                if i > c[-1] and (i,) in frequent:
                    cand = c + (i,)
                    if all(cand[:j] + cand[j + 1:] in kept for j in range(size)):
                        both = ids & tids[i]
                        if len(both) >= min_count:
                            nxt[cand] = both
        kept = nxt
    return t, frequent


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_itemsets_match_brute_force(spark, mid_dir, odd_dir, scale):
    src = _source(scale, mid_dir, odd_dir)
    t, want = _brute_force_itemsets(_baskets(src))
    got = {tuple(r["items"]): (r["support_count"], r["support"])
           for r in jobs.frequent_itemsets(spark, src).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    for k, (count, share) in got.items():
        assert share == pytest.approx(count / t)


@pytest.mark.parametrize("scale", SCALES)
def test_association_rules_match_brute_force(spark, mid_dir, odd_dir, scale):
    src = _source(scale, mid_dir, odd_dir)
    t, sets = _brute_force_itemsets(_baskets(src))
    want = {}
    for s, count in sets.items():
        if len(s) < 2:
            continue
        for c in s:
            a = tuple(x for x in s if x != c)
            conf = count / sets[a]
            if conf >= 0.2:
                want[(a, c)] = (count, conf, conf / (sets[(c,)] / t))
    got = {(tuple(r["antecedent"]), r["consequent"]):
           (r["support_count"], r["confidence"], r["lift"])
           for r in jobs.association_rules(spark, src).collect()}
    assert set(got) == set(want)
    for key, (count, conf, lift) in want.items():
        assert got[key][0] == count
        assert got[key][1] == pytest.approx(conf)
        assert got[key][2] == pytest.approx(lift)
