"""Snapshot-history jobs without reference SQL, checked by brute force in
plain Python: approximate quantiles and distinct counts against exact ranks
and counts, and listing changes between consecutive days."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest

from aluguel import jobs
from aluguel.operators import history
from aluguel.sources import snapshots, tables
from test_sql_reference import rows_of, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def combined(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, [r.asDict() for r in snapshots.combine_snapshots(tables.raw_snapshots(spark, root)).collect()]


def groups(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in key)].append(r)
    return out


def test_approx_rent_quantiles_within_rank_tolerance(spark, combined):
    root, rows = combined
    by_day = groups(rows, ("website", "snapshot_date"))
    got = {(r["website"], r["snapshot_date"]): r for r in jobs.approx_rent_quantiles(spark, root).collect()}
    assert set(got) == set(by_day)
    for key, members in by_day.items():
        prices = sorted(m["price"] for m in members)
        n = len(prices)
        assert got[key]["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            value = got[key][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks, (key, col, value)
            tolerance = max(1, 0.01 * n)
            assert min(abs(r - target) for r in ranks) <= tolerance


def test_approx_distinct_listings_within_five_percent(spark, combined):
    root, rows = combined
    by_day = groups(rows, ("website", "snapshot_date"))
    got = {(r["website"], r["snapshot_date"]): r for r in jobs.approx_distinct_listings(spark, root).collect()}
    for key, members in by_day.items():
        exact = len({tuple(m[c] for c in history.LISTING) for m in members})
        assert got[key]["rows"] == len(members)
        assert got[key]["distinct_listings"] <= len(members)
        assert abs(got[key]["distinct_listings"] - exact) <= 0.05 * exact


def brute_changes(rows, scope):
    presence = defaultdict(dict)  # (scope) -> {day: {identity: min price}}
    for r in rows:
        s = tuple(r[k] for k in scope)
        ident = tuple(r[c] for c in history.IDENTITY_COLUMNS)
        day = presence[s].setdefault(r["snapshot_date"], {})
        day[ident] = min(day.get(ident, math.inf), r["price"])
    changes, prices = [], []
    for s, days in presence.items():
        ordered = sorted(days)
        for before, today in zip(ordered, ordered[1:]):
            old, new = days[before], days[today]
            for ident in new.keys() - old.keys():
                changes.append((*s, today, before, "new", *ident, new[ident]))
            for ident in old.keys() - new.keys():
                changes.append((*s, today, before, "gone", *ident, old[ident]))
            for ident in new.keys() & old.keys():
                if new[ident] != old[ident]:
                    prices.append((*s, today, before, *ident, old[ident], new[ident]))
    return rows_of(changes), rows_of(prices)


def test_snapshot_changes_match_brute_force(spark, combined):
    root, rows = combined
    changes, prices = brute_changes(rows, ("website",))
    assert spark_rows(jobs.snapshot_new_and_gone(spark, root)) == changes
    assert spark_rows(jobs.snapshot_price_changes(spark, root)) == prices


def test_capture_changes_match_brute_force(spark, combined):
    root, _ = combined
    listings = [r.asDict() for r in jobs.extract_card_captures(spark, root).collect()]
    changes, prices = brute_changes(listings, ("website", "search_url"))
    assert spark_rows(jobs.new_and_gone_listings(spark, root)) == changes
    assert spark_rows(jobs.price_changes(spark, root)) == prices


def test_exact_median_matches_python(spark):
    import random
    import statistics
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(1, 50))) for _ in range(2001)]
    rows += [("even", v) for v in (1.0, 2.0, 2.0, 10.0)]
    rows += [("one", 3.5), ("pair", 1.0), ("pair", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r["m"] for r in history.exact_median(df, ["g"], "v", "m").collect()}
    expected = {}
    for g, v in rows:
        expected.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in expected.items()}


def test_rent_by_city_matches_brute_force(spark, data_dir):
    import statistics

    import pyarrow.parquet as pq
    root = f"{data_dir}/odd"
    places = {s["search_url"]: (s["city"], s["state"], s["listing_kind"])
              for s in pq.read_table(f"{root}/searches.parquet").to_pylist()}
    groups_ = defaultdict(list)
    for r in jobs.extract_card_captures(spark, root).collect():
        groups_[(r["website"], r["snapshot_date"], *places.get(r["search_url"], (None, None, None)))].append(r)
    expected = []
    for key, rows in groups_.items():
        ratios = [r["price"] / r["area"] for r in rows if r["area"] is not None and r["area"] > 0]
        expected.append((*key, len(rows), statistics.median(r["price"] for r in rows),
                         statistics.median(ratios) if ratios else None))
    assert spark_rows(jobs.rent_by_city(spark, root)) == rows_of(expected)


def test_exact_median_over_a_wide_range(spark):
    """Negative, tiny, huge and repeated values, and a group that is NULL; odd and even counts."""
    rnd = random.Random(8)
    rows = [(g, rnd.choice([-1, 1]) * 10 ** rnd.uniform(-6, 12)) for g in ("a", "b", None) for _ in range(500 + (g == "b"))]
    rows += [("c", 1_000 + i * 1e-7) for i in range(300)] + [("d", 0.0), ("d", -0.5)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.m for r in history.exact_median(df, ["g"], "x", "m").collect()}
    assert got == {g: statistics.median(x for h, x in rows if h == g) for g in ("a", "b", "c", "d", None)}
