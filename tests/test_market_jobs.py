"""Jobs over the whole snapshot history and over two number readings, against plain Python."""

from __future__ import annotations

import io
from collections import defaultdict
from statistics import median

import pyarrow.parquet as pq
import pytest

from aluguel import jobs, schemas

EIGHT = schemas.LISTING_COLUMNS


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def fold(text: str) -> str:
    return " ".join(text.split()).lower()


@pytest.fixture(scope="module")
def history(root):
    """(website, day, eight values) of every stored snapshot row, read without Spark."""
    rows = []
    for f in pq.read_table(f"{root}/snapshot_files.parquet").to_pylist():
        rows += [{**r, "source_path": f["source_path"]} for r in pq.read_table(io.BytesIO(f["content"])).to_pylist()]
    from_files = len(rows)
    rows += pq.read_table(f"{root}/raw_snapshots.parquet").to_pylist()
    return [(*r["source_path"].split("/")[1:3], *[r[c] for c in EIGHT]) for r in rows], from_files


def test_snapshot_files(spark, root, history):
    rows, n = history
    got = jobs.read_snapshot_files(spark, root)
    assert got.schema == schemas.SNAPSHOT_LISTINGS
    assert sorted(map(repr, ((r[0], str(r[1]), *[x and float(x) if type(x) is int else x for x in r[2:]]) for r in got.collect()))) == \
        sorted(map(repr, ((*r[:2], *[x and float(x) if type(x) is int else x for x in r[2:]]) for r in rows[:n])))


def test_property_history(spark, root, history):
    days, latest = defaultdict(lambda: defaultdict(list)), {}
    for website, day, price, _, address, neighborhood, *_ in history[0]:
        latest[website] = max(latest.get(website, day), day)
        if fold(address):
            days[website, fold(address), fold(neighborhood)][day].append(price)
    expected = {(*k, min(d), max(d), len(d), min(d[min(d)]), min(d[max(d)]), max(d) == latest[k[0]]) for k, d in days.items()}
    got = jobs.property_history(spark, root).collect()
    assert {(*r[:3], str(r[3]), str(r[4]), *r[5:]) for r in got} == expected and len(got) == len(expected)


def test_rent_trend(spark, root, history):
    prices = defaultdict(list)
    for _, day, price, _, _, neighborhood, *_ in history[0]:
        prices[day[:7], fold(neighborhood)].append(price)
        prices[day[:7], None].append(price)
    def before(month: str) -> str:
        year, m = map(int, month.split("-"))
        return f"{year - (m == 1)}-{(m - 2) % 12 + 1:02}"
    expected = {(m, loc, len(p), median(p), median(prices[before(m), loc]) if (before(m), loc) in prices else None)
                for (m, loc), p in list(prices.items())}
    assert {(str(r[0])[:7], *r[1:]) for r in jobs.rent_trend(spark, root).collect()} == expected


def test_current_listings(spark, root):
    active = {(r.website, r.search_url) for r in spark.read.parquet(f"{root}/searches.parquet").collect() if r.active}
    newest = {}
    for r in jobs.result_count(spark, root).collect():
        if r.result_count is not None and (r.website, r.search_url) in active:
            key = r.website, r.search_url
            newest[key] = max(newest.get(key, r.snapshot_date), r.snapshot_date)
    shown = defaultdict(set)
    for r in jobs.extract_card_captures(spark, root).collect():
        if newest.get((r.website, r.search_url)) == r.snapshot_date:
            shown[(r.website, *[r[c] for c in EIGHT])].add((r.search_url, r.snapshot_date))
    expected = {(*k, len({s for s, _ in v}), max(d for _, d in v)) for k, v in shown.items()}
    got = jobs.current_listings(spark, root).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_reading_changes_and_added_patterns(spark, root):
    def by_card(df):
        return {(r.page_id, r.card_pos): r for r in df.collect()}

    old, new = by_card(jobs.extract_listings(spark, root)), by_card(jobs.extract_listings_grouped(spark, root))
    values = ("price", "condominium", "area")
    expected = {}
    for card in old.keys() | new.keys():
        a, b = ([r[c] for c in values] if (r := side.get(card)) else None for side in (old, new))
        if a != b:
            expected[card] = ("gained" if a is None else "lost" if b is None else "changed", *(a or [None] * 3), *(b or [None] * 3))
    assert {k: tuple(r)[6:] for k, r in by_card(jobs.grouped_reading_changes(spark, root)).items()} == expected

    wider = by_card(jobs.extract_listings_with_patterns(spark, root))
    assert {k: tuple(r)[:-2] for k, r in wider.items()} == {k: tuple(r) for k, r in old.items()}


def test_added_pattern_values(spark):
    from aluguel.functions import text
    from aluguel.operators import cards
    rows = [("360 m² tot. 120 m² útil",), ("1.200 m² tot.",), ("80 m²",), (None,)]
    columns = cards.extract_fields("t", {"total": (text.TOTAL_AREA, None), "usable": (text.USABLE_AREA, None)})
    got = spark.createDataFrame(rows, "t string").select(*[c.alias(n) for n, c in columns.items()]).collect()
    assert list(map(tuple, got)) == [(360, 120), (200, None), (None, None), (None, None)]
