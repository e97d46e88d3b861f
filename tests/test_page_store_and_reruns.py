"""The page store, reruns of late days, and page manifests of runs with very many pages."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
from hashlib import sha256

import pytest

from aluguel import jobs
from aluguel.operators import pages
from aluguel.plans import daily, reruns
from aluguel.sources import tables
from test_sql_reference import spark_rows


def files_below(path) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def listings_of(spark, stored, sites, website, day, out) -> int | None:
    try:
        return daily.daily_run(spark, stored, sites, website, day, out).count()
    except daily.NoReadableRun:
        return None


def test_pages_are_parsed_once_for_both_runs_of_their_days(spark, data_dir, tmp_path, monkeypatch):
    root, out, parse, parsed = f"{data_dir}/sf0.001", str(tmp_path / "daily"), pages.page_rows, []
    monkeypatch.setattr(pages, "page_rows", lambda *args, **more: parsed.append(1) or parse(*args, **more))
    got = spark_rows(jobs.rerun_late_days(spark, root))
    assert got and len(parsed) == 1
    stored, sites = tables.result_pages(spark, root), tables.sites(spark, root)
    reruns.run_on_schedule(spark, stored, sites, out)
    assert got == spark_rows(reruns.rerun_late_days(spark, stored, sites, out))


@pytest.mark.parametrize("n", [1, 9_999, 10_000, 10_001, 25_000])
def test_page_numbers_come_in_blocks(spark, data_dir, n):
    sites = tables.sites(spark, f"{data_dir}/odd")
    website = sites.first().website
    counts = spark.createDataFrame([(website, dt.date(2026, 10, 1), "https://x.example/a.html", n)],
                                   "website string, snapshot_date date, search_url string, page_count bigint")
    rows = pages.expected_pages(counts, sites).orderBy("page_no").collect()
    assert [r.page_no for r in rows] == list(range(1, n + 1))
    assert rows[0].url == "https://x.example/a.html" and (n == 1 or rows[-1].url == f"https://x.example/a-pagina-{n}.html")


def test_impossible_page_counts_are_reported(spark, data_dir):
    sites = tables.sites(spark, f"{data_dir}/odd")
    key = (sites.first().website, dt.date(2026, 10, 1))
    counts = spark.createDataFrame([(*key, "a.html", 3_000_000_000), (*key, "b.html", 2), (*key, "c.html", 0), (*key, "d.html", None)],
                                   "website string, snapshot_date date, search_url string, page_count bigint")
    rows = [(r.search_url, r.page_no, r.url) for r in pages.expected_pages(counts, sites).collect()]
    assert sorted(rows, key=str) == [("a.html", None, None), ("b.html", 1, "b.html"), ("b.html", 2, "b-pagina-2.html")]
