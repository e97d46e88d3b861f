"""Stored pages kept as HTML files run through the same extract.  The pages
and listings here are made up for the test."""

from __future__ import annotations

import datetime as dt

from aluguel.plans import extract
from aluguel.sources import tables
from test_sql_reference import spark_rows

CARD = ('<li class="ListingCard-sc-9xk3b2-5 qWpRtY"><p class="Amount-sc-2hd8sa-3 mKoPqz">R$ {price}</p>'
        '<p class="Fees-sc-2hd8sa-1 vBnMxc">R$ 300</p>'
        '<p class="StreetLine-sc-7ty6ue-0 hGfDsa postingStreet">Rua A, {n}</p>'
        '<p class="DistrictLine-sc-7ty6ue-2 kJhGfd">Centro, X</p>'
        '<p class="KeyFacts-sc-5rt4ew-0 pOiUyt">50 m² 2 quartos</p></li>')


def page(count, prices):
    cards = "".join(CARD.format(price=p, n=i) for i, p in enumerate(prices, 1))
    return (f'<html><body><h1 class="Heading-sc-4rq2p1-0 tZkLmN">{count} Imóveis</h1>'
            f'<ul>{cards}</ul></body></html>')


def test_html_files_extract(spark, data_dir, tmp_path):
    day = tmp_path / "larcerto" / "2026-11-02"
    day.mkdir(parents=True)
    (day / "imoveis-aluguel-centro-x.html").write_text(page(25, ["1.500", "900"]), encoding="utf-8")
    (day / "imoveis-aluguel-centro-x-pagina-2.html").write_text(page(25, ["2.000"]), encoding="utf-8")
    (day / "imoveis-aluguel-centro-x-pagina-3.html").write_text(page(25, ["700"]), encoding="utf-8")
    sites = tables.sites(spark, f"{data_dir}/sf0.001")
    pages = tables.read_page_files(spark, str(tmp_path), sites)
    assert pages.count() == 3
    got = spark_rows(extract.extract_listings(pages, sites).select(
        "website", "snapshot_date", "search_url", "page_no", "card_pos", "price"))
    search = "https://www.larcerto.example/imoveis-aluguel-centro-x.html"
    when = dt.date(2026, 11, 2).isoformat()
    assert got == sorted([("larcerto", when, search, 1, 1, 1500.0), ("larcerto", when, search, 1, 2, 900.0),
                          ("larcerto", when, search, 2, 1, 2000.0)], key=repr)
