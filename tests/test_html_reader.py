"""The visible-text reader on hand-written pages with the markup problems of
stored portal pages.  All markup here is made up for the tests."""

from __future__ import annotations

import pytest

from aluguel.functions import html as html_reader
from aluguel.functions.html import visible_text

TITLE, CARD = ".t-title.x", ".card.c1"
FIELDS = (".price", ".fees", ".street.s", ".district", ".facts")


def card(price="R$ 1.000", fees="R$ 100", street="Rua A, 1", district="Centro, X", facts="50 m² 2 quartos",
         cls="card c1"):
    parts = [f'<li class="{cls}">']
    for sel, value in zip(FIELDS, (price, fees, street, district, facts)):
        if value is not None:
            parts.append(f'<p class="{" ".join(sel.strip(".").split("."))}">{value}</p>')
    parts.append("</li>")
    return "".join(parts)


def page(*cards, title='<h1 class="t-title x">42 Imóveis</h1>'):
    return f"<html><body>{title}<ul>{''.join(cards)}</ul></body></html>"


@pytest.fixture(autouse=True, params=[False, True], ids=["lean", "stdlib"])
def tokenizer(request, monkeypatch):
    """Run every case with both tokenizers."""
    stdlib = request.param
    original = html_reader.read_page
    monkeypatch.setattr(html_reader, "read_page",
                        lambda *a, **k: original(*a, **{**k, "stdlib": stdlib}))


def read_page(*args, **kwargs):
    return html_reader.read_page(*args, **kwargs)


def read(html):
    return read_page(html, TITLE, CARD, FIELDS)


def test_title_and_fields():
    title, cards = read(page(card(), card(price="R$ 2.000")))
    assert title == "42 Imóveis"
    assert [c["price_text"] for c in cards] == ["R$ 1.000", "R$ 2.000"]
    assert cards[0] == {"price_text": "R$ 1.000", "expenses_text": "R$ 100", "address_text": "Rua A, 1",
                        "location_text": "Centro, X", "features_text": "50 m² 2 quartos"}


def test_absent_and_empty_elements():
    _, cards = read(page(card(fees=None, street="")))
    assert cards[0]["expenses_text"] is None
    assert cards[0]["address_text"] == ""


def test_class_tokens_any_order_extra_allowed_lookalikes_rejected():
    html = page(card(cls="c1 extra card"), card(cls="card c1x"), card(cls="cards c1"))
    _, cards = read(html)
    assert len(cards) == 1


def test_comments_and_scripts_hold_no_cards():
    hidden = f"<!-- {card()} --><script>var s = '{card()}';</script><style>.card{{}}</style>"
    title, cards = read(page(card(price="R$ 3.000")).replace("<ul>", "<ul>" + hidden))
    assert [c["price_text"] for c in cards] == ["R$ 3.000"]


def test_entities_and_whitespace():
    _, cards = read(page(card(price="R$&nbsp;1.500", facts="70 m&sup2;  <b>2</b>\n quartos", street="  Av. &#211;  ")))
    assert cards[0]["price_text"] == "R$ 1.500"
    assert cards[0]["features_text"] == "70 m² 2 quartos"
    assert cards[0]["address_text"] == "Av. Ó"


def test_block_tags_end_lines():
    facts = "<ul class='facts'><li>120 m²</li><li>3 quartos</li><li>2 vagas</li></ul>"
    html = page(card(facts=None).replace("</li>", facts + "</li>", 1))
    _, cards = read(html)
    assert cards[0]["features_text"] == "120 m²\n3 quartos\n2 vagas"
    assert visible_text(["a", None, " ", None, "b  c"]) == "a\nb c"


def test_first_match_wins_and_struck_price_is_text():
    two = card().replace('<p class="price">R$ 1.000</p>', '<p class="price"><s>R$ 6.706</s></p><p class="price">Consultar preço</p>')
    _, cards = read(page(two))
    assert cards[0]["price_text"] == "R$ 6.706"


def test_field_after_card_does_not_belong_to_it():
    html = page(card(fees=None) + '<p class="fees">R$ 999</p>')
    _, cards = read(html)
    assert cards[0]["expenses_text"] is None


def test_same_card_twice_and_page_without_cards():
    _, cards = read(page(card(), card()))
    assert len(cards) == 2 and cards[0] == cards[1]
    assert read(page()) == ("42 Imóveis", [])
    assert read(None) == (None, [])
    assert read(page(title="")) == (None, [])


def test_unclosed_list_items_do_not_leak_fields():
    html = ('<ul><li class="card c1"><p class="price">R$ 1.000</p>'
            '<li class="card c1"><p class="fees">R$ 5</p></ul>')
    _, cards = read(html)
    assert len(cards) == 2
    assert cards[0]["price_text"] == "R$ 1.000" and cards[0]["expenses_text"] is None
    assert cards[1]["price_text"] is None and cards[1]["expenses_text"] == "R$ 5"


def test_title_only_reader_stops_early():
    html = page(*[card() for _ in range(500)])
    assert read_page(html, TITLE, None, (None,) * 5, want_cards=False) == ("42 Imóveis", [])


@pytest.mark.parametrize("attribute", ["data-city=d'Oeste", "title='d'Oeste'", 'title="5" tv"', "a=b='c'", "d'x", 'alt = "a > b"'])
def test_stray_quotes_do_not_lose_cards(attribute):
    page = f'<h1 class="t">2 casas</h1><div {attribute} class="card"><p class="p">R$ 900</p></div><div class=card><p class="p">it\'s "R$ 5"</p></div>'
    args = (page, ".t", ".card", [".p"] * 5)
    got = read_page(*args)
    assert got == read_page(*args, stdlib=True) and len(got[1]) == 2
