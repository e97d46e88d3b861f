"""The lean regex tokenizer gives the same page texts as the standard
library's html.parser: on every stored page and on generated markup."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aluguel.functions.html import read_page

SELECTORS = ("price_selector", "expenses_selector", "address_selector", "location_selector", "features_selector")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_pages(data_dir, scale):
    root = f"{data_dir}/{scale}"
    sites = {s["website"]: s for s in pq.read_table(f"{root}/sites.parquet").to_pylist()}
    for page in pq.read_table(f"{root}/result_pages.parquet", columns=["website", "html"]).to_pylist():
        s = sites[page["website"]]
        args = (page["html"], s["title_selector"], s["card_selector"], [s[k] for k in SELECTORS])
        assert read_page(*args) == read_page(*args, stdlib=True)
        assert read_page(*args, want_cards=False)[0] == read_page(*args, stdlib=True)[0]


# Generated markup: nested elements from a small vocabulary, class lists in
# any order, entities, comments, scripts, void and self-closed tags, stray
# end tags and unclosed elements.
TAGS = ["div", "li", "ul", "p", "span", "h1", "a", "b", "section", "br", "img", "script", "style"]
CLASSES = ["card", "c1", "x", "price", "fees", "t", "cards", "c1x"]
words = st.sampled_from(["R$", "1.500", "&nbsp;", "&sup2;", "m²", "quartos", " ", "\n", "a&amp;b", "<", "Rua", "&#243;"])


@st.composite
def markup(draw, depth=0):
    parts = []
    for _ in range(draw(st.integers(0, 4))):
        kind = draw(st.sampled_from(["text", "element", "comment", "stray", "selfclosed"] if depth < 3 else ["text"]))
        if kind == "text":
            parts.append("".join(draw(st.lists(words, max_size=4))))
        elif kind == "comment":
            parts.append(f"<!-- {draw(words)} <div class='card c1'>x</div> -->")
        elif kind == "stray":
            parts.append(f"</{draw(st.sampled_from(TAGS))}>")
        else:
            tag = draw(st.sampled_from(TAGS))
            cls = " ".join(draw(st.lists(st.sampled_from(CLASSES), max_size=3)))
            quote = draw(st.sampled_from(['"', "'"]))
            attrs = f" class={quote}{cls}{quote}" if cls else draw(st.sampled_from(["", " id=z", " data-x='1'"]))
            if kind == "selfclosed":
                parts.append(f"<{tag}{attrs}/>")
                continue
            inner = draw(markup(depth + 1))
            closed = draw(st.booleans())
            parts.append(f"<{tag}{attrs}>{inner}" + (f"</{tag}>" if closed else ""))
    return "".join(parts)


@settings(max_examples=300, deadline=None)
@given(markup())
def test_generated_markup(doc):
    args = (doc, ".t", ".card.c1", [".price", ".fees", ".x", ".price.x", ".c1x"])
    assert read_page(*args) == read_page(*args, stdlib=True)


class _CountTags(__import__("html.parser").parser.HTMLParser):
    def __init__(self, tag):
        super().__init__()
        self.tag, self.count = tag, 0

    def handle_starttag(self, tag, attrs):
        self.count += tag == self.tag

    def handle_startendtag(self, tag, attrs):
        self.count += tag == self.tag


def test_messy_web_pages_with_tag_selectors(data_dir):
    """Raw web pages with unclosed tags, entities, comments and scripts: both
    tokenizers agree, and every <li> outside comments and scripts is a card."""
    rows = pq.read_table(f"{data_dir}/sf0.01/pages.parquet", columns=["html"]).to_pylist()
    for row in rows:
        args = (row["html"], "h1", "li", ["a"] * 5)
        lean = read_page(*args)
        assert lean == read_page(*args, stdlib=True)
        counter = _CountTags("li")
        counter.feed(row["html"] or "")
        counter.close()
        assert len(lean[1]) == counter.count
