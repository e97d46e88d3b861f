"""Streams fed in arrival order across restarts, and the shape of the plans."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

from aluguel import jobs
from aluguel.operators import captures, monitoring, pages
from aluguel.plans import extract
from aluguel.sources import tables
from aluguel.streaming import pages as page_stream
from aluguel.streaming import rejects as reject_stream
from test_sql_reference import spark_rows


def split_by_arrival(src: str, dest: str, order: str, parts: int, reverse_first: bool = False) -> list[str]:
    """Write the rows of one stored table into ``parts`` files in arrival order;
    returns the file paths in the order they should arrive."""
    table = pq.read_table(src).sort_by([(order, "ascending")])
    if reverse_first:
        table = table.take(pa.array(list(range(table.num_rows))[::-1]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_stream_extract_survives_restart_in_any_order(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    incoming, source = tmp_path / "incoming", tmp_path / "source"
    incoming.mkdir()
    source.mkdir()
    # Latest-stored pages first, so later pages tend to arrive before their page 1.
    files = split_by_arrival(f"{root}/result_pages.parquet", str(incoming), "stored_at", 6, reverse_first=True)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    sites = tables.sites(spark, root)
    for batch in (files[:3], files[3:]):
        for f in batch:
            (source / f.rsplit("/", 1)[1]).write_bytes(open(f, "rb").read())
        stream = (spark.readStream.schema(tables.schemas.RESULT_PAGES)
                  .option("maxFilesPerTrigger", 1).parquet(str(source)))
        page_stream.start(spark, stream, sites, out, ckpt).awaitTermination()
    got = page_stream.read_output(spark, out)
    assert got.count() == got.select("page_id", "card_pos").distinct().count()
    assert spark_rows(got) == spark_rows(jobs.extract_listings(spark, root))


def test_stream_keeps_large_numbers_and_waits_for_larger_counts(spark, data_dir, tmp_path):
    """Page 3 waits for a count that covers it; its area, made up for the test, exceeds what a double holds."""
    area, day = 2**53 + 1, dt.date(2026, 10, 1)
    site = tables.sites(spark, f"{data_dir}/odd").first().asDict()

    def element(role, content):
        return f"<div class='{site[role + '_selector'].strip('.').replace('.', ' ')}'>{content}</div>"

    def page(page_id, page_no, title):
        card = element("card", element("price", "R$ 900") + element("expenses", "") + element("address", "Rua A") +
                       element("location", "Centro") + element("features", f"{area} m²"))
        at = dt.datetime(2026, 10, 1)
        return (page_id, site["website"], day, "https://x.example/a.html", page_no, "https://x.example/a.html", 200, at, at,
                element("title", title) + card)

    arrivals = [[page(1, 3, "")], [page(2, 1, "21 Imóveis")], [page(3, 1, "41 Imóveis")], [page(4, 3, ""), page(5, 4, "")]]
    source, out, ckpt = str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    seen = []
    for rows in arrivals:
        spark.createDataFrame(rows, tables.schemas.RESULT_PAGES).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(tables.schemas.RESULT_PAGES).parquet(source)
        page_stream.start(spark, stream, tables.sites(spark, f"{data_dir}/odd"), out, ckpt).awaitTermination()
        seen.append(sorted((r.page_id, r.area) for r in page_stream.read_output(spark, out).collect()))
    assert seen == [[], [(2, area)], [(1, area), (2, area), (3, area)], [(1, area), (2, area), (3, area), (4, area)]]


def test_page_counts_go_only_to_the_states_of_pages_they_cover(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = page_stream.stream_rows(tables.result_pages(spark, root), tables.sites(spark, root))
    told = rows.where("NOT is_card").groupBy("page_id").agg(F.count("*").alias("states"), F.max("page_count").alias("pages")).collect()
    assert told and all(r.states == min(-(-r.pages // page_stream.BUCKET_PAGES), page_stream.BUCKETS) for r in told)


def test_stream_extract_with_a_run_in_many_states(spark, data_dir, tmp_path, monkeypatch):
    """States of one page each, used again from the fourth page on."""
    monkeypatch.setattr(page_stream, "BUCKET_PAGES", 1)
    monkeypatch.setattr(page_stream, "BUCKETS", 3)
    root = f"{data_dir}/odd"
    stream = tables.read_stream(spark, root, "result_pages")
    page_stream.start(spark, stream, tables.sites(spark, root), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert spark_rows(page_stream.read_output(spark, str(tmp_path / "out"))) == spark_rows(jobs.extract_listings(spark, root))


def test_stream_reject_counts_ignore_late_copies(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    source = tmp_path / "source"
    source.mkdir()
    split_by_arrival(f"{root}/card_texts.parquet", str(source), "captured_at", 5)
    # Every card delivered once more, after all the others.
    pq.write_table(pq.read_table(f"{root}/card_texts.parquet"), str(source / "part-999.parquet"))
    stream = spark.readStream.schema(tables.schemas.CARD_TEXTS).option("maxFilesPerTrigger", 2).parquet(str(source))
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    reject_stream.start(spark, stream, out, ckpt).awaitTermination()
    expected = monitoring.reject_reason_counts(captures.classified_captures(tables.card_texts(spark, root)))
    assert spark_rows(reject_stream.read_counts(spark, out)) == spark_rows(expected)


def test_totals_are_counted_in_many_tasks_and_written_as_one_file(spark, tmp_path):
    task = F.udf(lambda: TaskContext.get().taskAttemptId(), "long").asNondeterministic()
    reject_stream.write_totals(spark.range(0, 8, 1, 8).select(task().alias("task")), str(tmp_path / "totals"))
    assert spark.read.parquet(str(tmp_path / "totals")).distinct().count() == 8
    assert len(list((tmp_path / "totals").glob("*.parquet"))) == 1


def explain(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lazy_extract_reads_html_once_per_branch_and_never_hash_shuffles_it(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    df = extract.extract_listings(tables.result_pages(spark, root), tables.sites(spark, root))
    plan = explain(df)
    assert plan.count("ArrowEvalPython (") == 2
    # The stored page table is one row group, so its pages are spread
    # round-robin before the reader; no hash-partitioned shuffle moves HTML.
    for block in re.findall(r"\(\d+\) Exchange\n(?:.+\n)+", plan):
        inputs = re.search(r"Input \[\d+\]: \[([^\]]*)\]", block).group(1)
        if "html" in inputs:
            assert "RoundRobinPartitioning" in block


def test_staged_extract_parses_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scanned = pages.scan_pages(tables.result_pages(spark, root))
    staged = pages.staged_page_rows(scanned, tables.sites(spark, root))
    plan = explain(jobs.extract_listings(spark, root))
    assert "ArrowEvalPython" not in plan and "html" not in plan
    assert "html" not in staged.columns


def test_capture_jobs_have_no_python(spark, data_dir):
    df = jobs.search_completeness(spark, f"{data_dir}/sf0.01")
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_snapshot_filter_reaches_the_scan(spark, data_dir):
    df = jobs.scan_snapshot(spark, f"{data_dir}/sf0.01")
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(source_path", plan)
    assert "ReadSchema: struct<source_path:string,price:double" in plan


def test_page_filter_of_one_day_reaches_the_scan(spark, data_dir):
    from aluguel.plans import daily
    root = f"{data_dir}/sf0.01"
    website, day = jobs.busiest_page_day(spark, root)
    classified, _, _, _ = daily.day_cards(tables.result_pages(spark, root), tables.sites(spark, root), {website: [day]})
    plan = classified._sc._jvm.PythonSQLUtils.explainString(classified._jdf.queryExecution(), "formatted")
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(website", plan)


def test_site_profiles_are_broadcast(spark, data_dir):
    """Otherwise all HTML would be shuffled by a handful of website names."""
    root = f"{data_dir}/sf0.01"
    plan = explain(extract.extract_listings(tables.result_pages(spark, root), tables.sites(spark, root)))
    assert plan.count("BroadcastHashJoin") >= 2
    for block in re.findall(r"\(\d+\) Exchange\n(?:.+\n)+", plan):
        assert "html" not in re.search(r"Input \[\d+\]: \[([^\]]*)\]", block).group(1)
