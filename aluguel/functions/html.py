"""Visible text of selected elements of stored result pages.

Spark has no HTML reader, so this is the one step that runs Python per row:
a single Arrow-batched UDF built on the standard library's ``html.parser``.
It streams each page once and keeps only the texts it needs, so its memory is
bounded by one page.

Selectors are simple: ``.a.b`` (an element whose class attribute holds every
listed token, in any order, extra tokens allowed; tokens compare exactly),
optionally prefixed with a tag name (``li.a``) or a bare tag name (``h1``).

Visible text follows a browser's ``innerText`` closely enough for listing
cards: character references are decoded; comments and the content of
``script`` and ``style`` hold neither text nor elements; block tags (and
``br``) end lines; inside a line every white-space run, U+00A0 included,
becomes one space; lines are trimmed, empty ones dropped, the rest joined with
line feeds.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = ("price_text", "expenses_text", "address_text", "location_text", "features_text")

# Tags whose start or end ends a line of visible text (plus <br>).
BLOCK_TAGS = frozenset(
    "div p li ul ol h1 h2 h3 h4 h5 h6 section article header footer nav table tr".split()
)
# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered text.
HIDDEN_TAGS = frozenset(("script", "style"))
# Start tags that close an open element of the same kind (HTML's implied end tags).
SELF_CLOSING_SIBLINGS = frozenset(("li", "p", "option", "tr", "td", "th", "dt", "dd"))

_BREAK = None  # a line break among collected text parts
_SPACE_RUN = re.compile(r"\s+")


# Python workers receive this module's functions by value, so they need not
# import the package (it may live only on the machine that submits the job).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SELECTORS: dict[str, tuple[str | None, frozenset[str]] | None] = {}


def parse_selector(selector: str | None) -> tuple[str | None, frozenset[str]] | None:
    """'.a.b' -> (None, {'a','b'}); 'li.a' -> ('li', {'a'}); 'h1' -> ('h1', {})."""
    if selector is None:
        return None
    parsed = _SELECTORS.get(selector)
    if parsed is None and selector not in _SELECTORS:
        sel = selector.strip()
        if sel:
            tag, *classes = sel.split(".")
            parsed = (tag.lower() or None, frozenset(c for c in classes if c))
        _SELECTORS[selector] = parsed
    return parsed


def _matches(sel, tag: str, classes: frozenset[str]) -> bool:
    if sel is None:
        return False
    want_tag, want_classes = sel
    return (want_tag is None or want_tag == tag) and want_classes <= classes


def visible_text(parts: list[str | None]) -> str:
    """Join collected text parts (None = line break) into browser-like visible text.

    Line feeds inside the source text are ordinary white space, as in a browser."""
    out, line = [], []
    for part in parts + [_BREAK]:
        if part is _BREAK:
            text = _SPACE_RUN.sub(" ", "".join(line)).strip()
            if text:
                out.append(text)
            line = []
        else:
            line.append(part)
    return "\n".join(out)


class _Collector:
    __slots__ = ("parts", "target", "field")

    def __init__(self, target, field):
        self.parts: list[str | None] = []
        self.target = target
        self.field = field


class _PageState:
    """What one pass over a page has found so far: the first title match and
    every card's five fields.  A tokenizer drives it with start tags (name and
    class attribute), end tags and decoded text."""

    def __init__(self, title_sel, card_sel, field_sels, want_cards: bool = True):
        self.title_sel, self.card_sel, self.field_sels = title_sel, card_sel, field_sels
        self.want_cards = want_cards
        self.title: str | None = None
        self.title_open = False
        self.cards: list[dict] = []
        self.stack: list[tuple[str, list[_Collector], dict | None]] = []
        self.active: list[_Collector] = []
        self.open_cards: list[dict] = []
        self.hidden = 0

    # -- element bookkeeping -------------------------------------------------
    def _close_top(self) -> None:
        tag, started, card = self.stack.pop()
        if tag in BLOCK_TAGS:
            self._emit(_BREAK)
        for col in started:
            self.active.remove(col)
            text = visible_text(col.parts)
            if col.field is None:
                self.title = text
                self.title_open = False
            else:
                col.target[col.field] = text
        if card is not None:
            self.open_cards.remove(card)

    def _emit(self, text: str | None) -> None:
        for col in self.active:
            col.parts.append(text)

    def start(self, tag: str, class_value: str | None) -> None:
        if self.hidden:
            return
        if tag in SELF_CLOSING_SIBLINGS:
            self._close_open_sibling(tag)
        if tag == "br":
            self._emit(_BREAK)
            return
        classes = frozenset(class_value.split()) if class_value else frozenset()
        started: list[_Collector] = []
        if self.title is None and not self.title_open and _matches(self.title_sel, tag, classes):
            self.title_open = True
            started.append(_Collector(None, None))
        card = None
        if self.want_cards:
            for open_card in self.open_cards:
                for field, sel in self.field_sels:
                    if open_card[field] is None and field not in open_card["_pending"] and _matches(sel, tag, classes):
                        open_card["_pending"].add(field)
                        started.append(_Collector(open_card, field))
            if _matches(self.card_sel, tag, classes):
                card = {f: None for f in FIELDS}
                card["_pending"] = set()
                self.cards.append(card)
                self.open_cards.append(card)
        if tag in BLOCK_TAGS:
            self._emit(_BREAK)
        self.active.extend(started)
        if tag in VOID_TAGS:
            for col in started:
                self.active.remove(col)
                if col.field is None:
                    self.title, self.title_open = "", False
                else:
                    col.target[col.field] = ""
            if card is not None:
                self.open_cards.remove(card)
            return
        if tag in HIDDEN_TAGS:
            self.hidden += 1
        self.stack.append((tag, started, card))

    def _close_open_sibling(self, tag: str) -> None:
        # An open <li> (or <p>, ...) is closed by the next one, unless a
        # container element opened after it.
        for i in range(len(self.stack) - 1, -1, -1):
            open_tag = self.stack[i][0]
            if open_tag == tag:
                while len(self.stack) > i:
                    self._close_top()
                return
            if open_tag in ("ul", "ol", "table", "div", "section", "article", "body", "dl", "select"):
                return

    def start_end(self, tag: str, class_value: str | None) -> None:
        """A self-closed start tag such as '<p class="x"/>'."""
        if tag in HIDDEN_TAGS:
            return  # '<script/>' holds nothing
        self.start(tag, class_value)
        if tag not in VOID_TAGS and not self.hidden and self.stack and self.stack[-1][0] == tag:
            self._close_top()

    def end(self, tag: str) -> None:
        if tag in HIDDEN_TAGS and self.hidden:
            self.hidden -= 1
            if self.stack and self.stack[-1][0] == tag:
                self.stack.pop()
            return
        if self.hidden:
            return
        if tag == "br":
            self._emit(_BREAK)
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    self._close_top()
                return
        if tag in BLOCK_TAGS:
            self._emit(_BREAK)

    def text(self, data: str) -> None:
        if not self.hidden and self.active:
            self._emit(data)

    @property
    def wants_text(self) -> bool:
        return bool(self.active) and not self.hidden

    def finish(self) -> None:
        while self.stack:
            self._close_top()


def _first_class(attrs) -> str | None:
    for name, value in attrs:
        if name == "class":
            return value
    return None


class _StdlibTokenizer(HTMLParser):
    """Drives a _PageState with the standard library's HTML tokenizer."""

    def __init__(self, state: _PageState):
        super().__init__(convert_charrefs=True)
        self.state = state

    def handle_starttag(self, tag, attrs):
        self.state.start(tag, _first_class(attrs))

    def handle_startendtag(self, tag, attrs):
        self.state.start_end(tag, _first_class(attrs))

    def handle_endtag(self, tag):
        self.state.end(tag)

    def handle_data(self, data):
        self.state.text(data)


# A lean tokenizer for the same job: one regex pass over tags, comments and
# declarations; text between them is decoded only while a field is open.
_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"                                   # comment
    r"|<[!?][^>]*>?"                                        # declaration, processing instruction
    r"|</([a-zA-Z][^\t\n\r\f />\x00]*)[^>]*>"              # end tag: name
    r"|<([a-zA-Z][^\t\n\r\f />\x00]*)((?:[^=>]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?)*+)>",  # start tag: name, attributes
    re.S,
)
# A quote opens a value only right after the equals sign; anywhere else it is an ordinary character.
_ATTRS = re.compile(r"([^\s/=][^\s/=]*)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'][^\s]*)?)?")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\t\n\r\f />])", re.I) for tag in HIDDEN_TAGS}


def _class_of(attributes: str) -> str | None:
    if "class" not in attributes.lower():
        return None
    for m in _ATTRS.finditer(attributes):
        if m.group(1).lower() == "class":
            value = m.group(2)
            if value is None:
                return None
            if value[:1] in ("'", '"'):
                value = value[1:-1]
            return unescape(value)
    return None


def _self_closed(attributes: str) -> bool:
    """'<p class="x"/>' is self-closed; in '<a href=/x/>' the slash belongs to the value."""
    text = attributes.rstrip()
    if not text.endswith("/"):
        return False
    last_end = 0
    for m in _ATTRS.finditer(text):
        last_end = m.end()
    return last_end < len(text)


def _tokenize(html: str, state: _PageState, stop_at_title: bool = False) -> None:
    pos, n = 0, len(html)
    while pos < n:
        m = _TOKENS.search(html, pos)
        if m is None:
            if state.wants_text:
                state.text(unescape(html[pos:]))
            break
        if m.start() > pos and state.wants_text:
            state.text(unescape(html[pos:m.start()]))
        pos = m.end()
        end_name, start_name = m.group(1), m.group(2)
        if start_name is not None:
            tag, attributes = start_name.lower(), m.group(3)
            if _self_closed(attributes):
                state.start_end(tag, _class_of(attributes))
            else:
                state.start(tag, _class_of(attributes))
                if tag in HIDDEN_TAGS:
                    close = _RAW_END[tag].search(html, pos)
                    pos = n if close is None else close.start()
        elif end_name is not None:
            state.end(end_name.lower())
            if stop_at_title and state.title is not None:
                return


def read_page(html: str | None, title_selector, card_selector, field_selectors, want_cards: bool = True,
              stdlib: bool = False):
    """(title_text, [card dict]) of one page; (None, []) for NULL html.

    ``field_selectors`` is a sequence of five selectors in FIELDS order.
    ``stdlib`` tokenizes with the standard library's html.parser instead of
    the lean regex tokenizer (same results on well-formed and typical broken
    markup; kept as the reference the lean one is tested against).
    """
    if html is None:
        return None, []
    fields = tuple(zip(FIELDS, (parse_selector(s) for s in field_selectors)))
    state = _PageState(parse_selector(title_selector), parse_selector(card_selector), fields, want_cards)
    if stdlib:
        tokenizer = _StdlibTokenizer(state)
        tokenizer.feed(html)
        tokenizer.close()
    else:
        # Titles sit near the top: without cards to read, stop at the title.
        _tokenize(html, state, stop_at_title=not want_cards)
    state.finish()
    cards = [{f: c[f] for f in FIELDS} for c in state.cards]
    return state.title, cards


CARD_TYPE = T.StructType([T.StructField(f, T.StringType(), True) for f in FIELDS])
PAGE_TEXT_TYPE = T.StructType([
    T.StructField("title_text", T.StringType(), True),
    T.StructField("cards", T.ArrayType(CARD_TYPE, True), True),
])
_ARROW_CARD = pa.struct([(f, pa.string()) for f in FIELDS])
_ARROW_PAGE = pa.struct([("title_text", pa.string()), ("cards", pa.list_(_ARROW_CARD))])


@F.arrow_udf(PAGE_TEXT_TYPE)
def _select_text_udf(html, title_sel, card_sel, price_sel, expenses_sel, address_sel, location_sel, features_sel):
    rows = []
    for h, t, c, *fs in zip(*(a.to_pylist() for a in (
            html, title_sel, card_sel, price_sel, expenses_sel, address_sel, location_sel, features_sel))):
        if h is None:
            rows.append(None)
            continue
        title, cards = read_page(h, t, c, fs)
        rows.append({"title_text": title, "cards": cards})
    return pa.array(rows, type=_ARROW_PAGE)


@F.arrow_udf(T.StringType())
def _title_text_udf(html, title_sel):
    out = []
    for h, t in zip(html.to_pylist(), title_sel.to_pylist()):
        out.append(None if h is None else read_page(h, t, None, (None,) * 5, want_cards=False)[0])
    return pa.array(out, type=pa.string())


def select_text(html: Column, title_selector: Column, card_selector: Column, price_selector: Column,
                expenses_selector: Column, address_selector: Column, location_selector: Column,
                features_selector: Column) -> Column:
    """struct<title_text, cards array<struct<five field texts>>> of a page (NULL for NULL html).

    In a card, a field is the visible text of the first descendant matching its
    selector: NULL when no element matches, '' when the element is empty.
    """
    return _select_text_udf(html, title_selector, card_selector, price_selector, expenses_selector,
                            address_selector, location_selector, features_selector)


def title_text(html: Column, title_selector: Column) -> Column:
    """Visible text of the first element matching the title selector, else NULL.

    Cheaper than ``select_text`` when only the title is needed: it stops
    reading a page once the title element has closed."""
    return _title_text_udf(html, title_selector)
