"""Jobs over stored result pages, checked against a brute-force pure-Python
version: pages are read one by one with the page reader and Python's ``re``
(whose ``\\s`` is exactly str.isspace), then filtered and counted in plain
Python.  The two share only the HTML reader, which has its own tests."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
import pytest

from aluguel import jobs
from aluguel.functions.html import read_page
from test_sql_reference import rows_of, spark_rows

PATTERNS = {
    "price": r"R\$\s*([0-9]+\.*[0-9]+)",
    "area": r"([0-9]+)\s*m²",
    "bedrooms": r"([0-9]+)\s*quartos?",
    "bathrooms": r"([0-9]+)\s*(?:banheiros?|ban.)",
    "garage": r"([0-9]+)\s*vagas?",
}
GROUPED = r"([0-9]+(?:\.[0-9]{3})*)(?:,[0-9]+)?"
LATER = re.compile(r"^(.*)-pagina-([0-9]+)\.html$", re.S)
FIELDS = ("price_text", "expenses_text", "address_text", "location_text", "features_text")


def first(pattern, value):
    m = None if value is None else re.search(pattern, value)
    return m.group(1) if m else None


def as_int(digits, limit=2**63 - 1):
    return None if digits is None or int(digits) > limit else int(digits)


def listing(c, grouped=False):
    if grouped:
        price = first(r"R\$\s*" + GROUPED, c["price_text"])
        fee = first(r"R\$\s*" + GROUPED, c["expenses_text"])
        area = as_int(None if (a := first(GROUPED + r"\s*m²", c["features_text"])) is None else a.replace(".", ""))
    else:
        price = first(PATTERNS["price"], c["price_text"])
        fee = first(PATTERNS["price"], c["expenses_text"])
        area = as_int(first(PATTERNS["area"], c["features_text"]))
    bath = as_int(first(PATTERNS["bathrooms"], c["features_text"]))
    return (
        None if price is None else float(price.replace(".", "")),
        None if fee is None else float(fee.replace(".", "")),
        None if c["address_text"] is None else c["address_text"].strip(),
        None if c["location_text"] is None else c["location_text"].strip(),
        area,
        as_int(first(PATTERNS["bedrooms"], c["features_text"])),
        1 if bath is None else bath,
        as_int(first(PATTERNS["garage"], c["features_text"])),
    )


def url_key(url):
    m = LATER.match(url)
    if m:
        n = int(m.group(2))
        return (m.group(1) + ".html", n) if n <= 2**31 - 1 else (None, None)
    return (url, 1) if url.endswith(".html") else (None, None)


class BruteForce:
    def __init__(self, root, grouped=False):
        pages = pq.read_table(f"{root}/result_pages.parquet").to_pylist()
        sites = {s["website"]: s for s in pq.read_table(f"{root}/sites.parquet").to_pylist()}
        self.pages = []
        for p in pages:
            if p["search_url"] is None or p["page_no"] is None:
                p["search_url"], p["page_no"] = url_key(p["url"])
            s = sites[p["website"]]
            fields = [s[k] for k in ("price_selector", "expenses_selector", "address_selector",
                                     "location_selector", "features_selector")]
            p["title"], p["cards"] = read_page(p["html"], s["title_selector"], s["card_selector"], fields)
            count = first(r"([0-9]+(?:\.[0-9]{3})*)" if grouped else r"([0-9]+)", p["title"])
            p["count"] = as_int(None if count is None else count.replace(".", ""))
            p["size"] = s["page_size"]
            self.pages.append(p)
        self.runs = {}
        for p in self.pages:
            if p["search_url"] is None or p["page_no"] is None:
                continue
            run = (p["website"], p["snapshot_date"], p["search_url"])
            best = self.runs.get(run)
            if p["page_no"] == 1 and p["count"] is not None:
                best = p["count"] if best is None else max(best, p["count"])
            self.runs[run] = best
        self.grouped = grouped

    def page_count(self, run):
        n = self.runs.get(run)
        return None if n is None else math.ceil(n / 20)

    def in_range(self, p):
        if p["search_url"] is None or p["page_no"] is None:
            return False
        n = self.page_count((p["website"], p["snapshot_date"], p["search_url"]))
        return n is not None and 1 <= p["page_no"] <= n

    def listings(self, pages):
        out = []
        for p in pages:
            for pos, c in enumerate(p["cards"], start=1):
                values = listing(c, self.grouped)
                if all(c[f] is not None for f in FIELDS) and values[0] is not None:
                    out.append((p["page_id"], pos, p["website"], p["snapshot_date"], p["search_url"],
                                p["page_no"], *values))
        return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, BruteForce(root), BruteForce(root, grouped=True)


def test_extract_listings(spark, scale):
    root, brute, _ = scale
    expected = rows_of(brute.listings([p for p in brute.pages if brute.in_range(p)]))
    assert spark_rows(jobs.extract_listings(spark, root)) == expected


def test_extract_listings_grouped(spark, scale):
    root, _, brute = scale
    expected = rows_of(brute.listings([p for p in brute.pages if brute.in_range(p)]))
    assert spark_rows(jobs.extract_listings_grouped(spark, root)) == expected


def test_stream_equals_batch(spark, scale):
    root, _, _ = scale
    assert spark_rows(jobs.extract_listings_stream(spark, root)) == spark_rows(jobs.extract_listings(spark, root))


def test_union_pages(spark, scale):
    root, brute, _ = scale
    got = [tuple(r) for r in jobs.union_pages(spark, root).collect()]
    assert rows_of(got) == rows_of(brute.listings(brute.pages))
    keys = [(r[2] is not None, r[2], r[3] is not None, r[3], r[4] is not None, r[4],
             r[5] is not None, r[5], r[1], r[0]) for r in got]
    assert keys == sorted(keys)


def test_explode_cards_and_titles(spark, scale):
    root, brute, _ = scale
    cards = [(p["page_id"], i, *[c[f] for f in FIELDS]) for p in brute.pages for i, c in enumerate(p["cards"], 1)]
    assert spark_rows(jobs.explode_cards(spark, root)) == rows_of(cards)
    titles = [(p["page_id"], p["title"], p["count"], None if p["count"] is None else math.ceil(p["count"] / 20))
              for p in brute.pages]
    assert spark_rows(jobs.page_titles(spark, root)) == rows_of(titles)


def test_page_ranges(spark, scale):
    root, brute, _ = scale
    counts = [(*run, n, None if n is None else math.ceil(n / 20)) for run, n in brute.runs.items()]
    assert spark_rows(jobs.search_page_counts(spark, root)) == rows_of(counts)
    keyed = [p for p in brute.pages if p["search_url"] is not None and p["page_no"] is not None]
    inside = [(p["page_id"], p["website"], p["snapshot_date"], p["search_url"], p["page_no"])
              for p in keyed if brute.in_range(p)]
    assert spark_rows(jobs.pages_in_range(spark, root)) == rows_of(inside)
    outside = []
    for p in keyed:
        n = brute.page_count((p["website"], p["snapshot_date"], p["search_url"]))
        reason = "no_count" if n is None else ("past_range" if p["page_no"] > n else None)
        if reason:
            outside.append((p["page_id"], p["website"], p["snapshot_date"], p["search_url"], p["page_no"], reason))
    assert spark_rows(jobs.out_of_range_pages(spark, root)) == rows_of(outside)


def test_run_summary_balances(spark, scale):
    root, brute, _ = scale
    rows = jobs.run_summary(spark, root).collect()
    assert all(r["cards"] == r["listings"] + r["rejects"] for r in rows)
    assert sum(r["listings"] for r in rows) == len(brute.listings([p for p in brute.pages if brute.in_range(p)]))
    assert sum(r["pages"] for r in rows) == len(brute.pages)


def test_daily_run_matches_brute_force(spark, scale, tmp_path):
    from aluguel.plans import daily
    from aluguel.sources import tables
    root, brute, _ = scale
    website, day = jobs.busiest_page_day(spark, root)
    todays = [p for p in brute.pages if p["website"] == website and p["snapshot_date"] == day
              and p["search_url"] is not None and p["page_no"] is not None]
    latest = {}
    for p in todays:
        if p["http_status"] != 200:
            continue
        key = (p["search_url"], p["page_no"])
        if key not in latest or (p["fetched_at"], p["page_id"]) > (latest[key]["fetched_at"], latest[key]["page_id"]):
            latest[key] = p
    counts = {}
    for (search, n), p in latest.items():
        if n == 1 and p["count"] is not None:
            counts[search] = math.ceil(p["count"] / 20)
    chosen = [p for (search, n), p in latest.items() if search in counts and 1 <= n <= counts[search]]
    expected = rows_of((r[2], r[3], r[4], r[5], r[1], *r[6:]) for r in brute.listings(chosen))
    got = daily.daily_run(spark, tables.result_pages(spark, root), tables.sites(spark, root), website, day,
                          str(tmp_path))
    assert spark_rows(got) == expected
