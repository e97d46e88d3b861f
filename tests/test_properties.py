"""Properties: rendering texts into a page and reading them back returns the
texts; every distinct card is exactly one of a listing or a reject, and the
result does not depend on how the input is partitioned.  All texts here are
generated for the tests."""

from __future__ import annotations

import html as html_lib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from aluguel.functions.html import read_page
from aluguel.operators import captures, cards as card_ops

FIELD_SELECTORS = (".p", ".e", ".a.b", ".l", ".f")
WS_RUN = re.compile(r"\s+")

text = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs", "Cc")), max_size=40))


def render(cards_texts):
    parts = ['<html><body><h1 class="t">12 Imóveis</h1><!-- <div class="card">x</div> -->']
    for texts in cards_texts:
        parts.append('<div class="card x">')
        for sel, value in zip(FIELD_SELECTORS, texts):
            if value is not None:
                parts.append(f'<span class="{" ".join(sel.strip(".").split("."))}">{html_lib.escape(value)}</span>')
        parts.append("</div>")
    parts.append("</body></html>")
    return "".join(parts)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(text, text, text, text, text), max_size=6))
def test_render_then_read(cards_texts):
    title, got = read_page(render(cards_texts), ".t", ".card", FIELD_SELECTORS)
    assert title == "12 Imóveis"
    expected = [{f: None if v is None else WS_RUN.sub(" ", v).strip()
                 for f, v in zip(("price_text", "expenses_text", "address_text", "location_text", "features_text"), t)}
                for t in cards_texts]
    assert got == expected


money = st.sampled_from([None, "", "R$ 1.500", "R$ 5", "Consultar preço", "R$ 1.250.000", "r$ 900"])
feature = st.sampled_from([None, "", "70 m² 2 quartos 1 ban.", "4 bancos", "2 Vagas", "3\nquartos"])
line = st.sampled_from([None, "", " Rua A ", "Centro, X"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4), money, money, line, line, feature), max_size=40),
       st.integers(1, 7))
def test_cards_split_into_listings_and_rejects(spark, rows, parts):
    # One text per card key; some cards delivered twice as exact copies.
    unique = {(p, c): (a, b, d, e, f) for p, c, a, b, d, e, f in rows}
    data = [("s", "2026-10-01", "u", p, c, *t) for (p, c), t in unique.items()]
    data += data[: len(data) // 3]
    df = spark.createDataFrame(
        data, "website string, snapshot_date string, search_url string, page_no int, card_pos int, "
              "price_text string, expenses_text string, address_text string, location_text string, "
              "features_text string").repartition(parts)
    classified = captures.classified_captures(df)
    distinct = df.dropDuplicates(captures.CARD_KEY).count()
    valid = card_ops.valid_listings(classified, captures.CARD_KEY).count()
    rejected = card_ops.rejected_cards(classified, captures.CARD_KEY).count()
    assert valid + rejected == distinct
    single = captures.classified_captures(df.coalesce(1))
    assert sorted(map(repr, single.collect())) == sorted(map(repr, classified.collect()))
