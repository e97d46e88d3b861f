"""Column -> Column readers for the texts of listing cards and result pages.

Every reader is a built-in Spark expression (regexp_extract, btrim, try_cast),
so it runs inside whole-stage code generation.  The patterns keep the number
quirks of the legacy daily extract by default (the values its
stored snapshots hold); ``grouped=True`` reads Brazilian
thousands groups and centavos properly instead.

Pattern notes, shared by all readers:

* digits are ASCII only, so no other script's digits are read;
* white space is exactly the set Python's ``str.isspace`` accepts (Java's
  ``\\s`` misses U+00A0 and the other Unicode space separators);
* a digit run too long for the target type reads as "no value", never as an
  error, because ANSI mode would otherwise raise on the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (Unicode 15): the C0 controls
# tab..carriage return, the four information separators, space, NEL, no-break
# space, and the Unicode space/line/paragraph separators.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regex character class; the characters are literal, which
# both Java regex (Spark) and RE2 (DuckDB) accept inside brackets.
WS = "[" + WS_CHARS + "]"

# The legacy extract's patterns, with \d narrowed to ASCII digits and \s
# widened to WS.  '(?:banheiros?|ban.)' reduces to 'ban' plus one character
# other than a line feed, which is what Python's '.' accepts.
MONEY = r"R\$" + WS + r"*([0-9]+\.*[0-9]+)"
AREA = r"([0-9]+)" + WS + r"*m²"
BEDROOMS = r"([0-9]+)" + WS + r"*quarto"
BATHROOMS = r"([0-9]+)" + WS + r"*ban[^\n]"
GARAGE = r"([0-9]+)" + WS + r"*vaga"
COUNT = r"([0-9]+)"
# Areas that some portals state apart: '360 m² tot. 120 m² útil'.
TOTAL_AREA = AREA + WS + "*tot"
USABLE_AREA = AREA + WS + "*útil"

# Brazilian number: digits, then groups of a dot and three digits, then an
# optional decimal comma part that is read but not kept.
GROUPED_NUMBER = r"([0-9]+(?:\.[0-9]{3})*)(?:,[0-9]+)?"
MONEY_GROUPED = r"R\$" + WS + r"*" + GROUPED_NUMBER
AREA_GROUPED = GROUPED_NUMBER + WS + r"*m²"
COUNT_GROUPED = r"([0-9]+(?:\.[0-9]{3})*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_group(text: Column | str, pattern: str) -> Column:
    """Group 1 of the leftmost match, or '' when nothing matches (NULL stays NULL)."""
    return F.regexp_extract(_col(text), pattern, 1)


def _no_dots(c: Column) -> Column:
    return F.replace(c, F.lit("."), F.lit(""))


def parse_money(text: Column | str, grouped: bool = False) -> Column:
    """Whole reais of the leftmost 'R$' amount, as double; NULL when there is none.

    Default: the amount needs two digits, any dots are dropped and only one dot
    group is read ('R$ 1.250.000' -> 1250, 'R$ 1500.50' -> 150050).
    grouped=True: thousands groups and centavos are understood
    ('R$ 1.250.000' -> 1250000, 'R$ 1.500,50' -> 1500, 'R$ 5' -> 5).
    """
    digits = _first_group(text, MONEY_GROUPED if grouped else MONEY)
    return _no_dots(digits).try_cast("double")


def parse_area(text: Column | str, grouped: bool = False) -> Column:
    """Square metres before the first 'm²', as bigint, else NULL.

    Default keeps the digit quirk: '1.200 m²' -> 200, '45,5 m²' -> 5.
    grouped=True gives 1200 and 45.
    """
    if grouped:
        return _no_dots(_first_group(text, AREA_GROUPED)).try_cast("bigint")
    return _first_group(text, AREA).try_cast("bigint")


def parse_bedrooms(text: Column | str) -> Column:
    """Digits before the lower-case word 'quarto(s)', else NULL."""
    return _first_group(text, BEDROOMS).try_cast("bigint")


def parse_bathrooms(text: Column | str) -> Column:
    """Digits before 'banheiro(s)' or 'ban' plus any character but a line feed; else 1."""
    return F.coalesce(_first_group(text, BATHROOMS).try_cast("bigint"), F.lit(1).cast("bigint"))


def parse_garage(text: Column | str) -> Column:
    """Digits before 'vaga(s)', else NULL (not zero)."""
    return _first_group(text, GARAGE).try_cast("bigint")


def strip_text(text: Column | str) -> Column:
    """Remove leading and trailing str.isspace() characters; '' stays '', NULL stays NULL."""
    return F.btrim(_col(text), F.lit(WS_CHARS))


def folded_text(text: Column | str) -> Column:
    """Text for comparing: every run of white space one space, ends trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(_col(text), WS + "+", " ")))


def result_count(title: Column | str, grouped: bool = False) -> Column:
    """Number of results read from a title: the first ASCII digit run.

    Default keeps the thousands-dot quirk ('1.234 Imóveis' -> 1); grouped=True
    reads the dot groups that follow the run ('1.234' -> 1234).
    """
    if grouped:
        return _no_dots(_first_group(title, COUNT_GROUPED)).try_cast("bigint")
    return _first_group(title, COUNT).try_cast("bigint")


def page_count(count: Column | str, page_size: Column | str | int) -> Column:
    """ceil(count / page_size), exact for any bigint count; NULL stays NULL."""
    n = _col(count).cast("decimal(20,0)")
    size = (F.lit(page_size) if isinstance(page_size, int) else _col(page_size)).cast("decimal(20,0)")
    return F.ceil(F.try_divide(n, size)).cast("bigint")


PAGE_SUFFIX = "-pagina-{n}.html"


def _split_suffix(suffix: str) -> tuple[str, str]:
    head, sep, tail = suffix.partition("{n}")
    if not sep:
        raise ValueError(f"page suffix template has no {{n}}: {suffix!r}")
    return head, tail


def page_url(search_url: Column | str, page_no: Column | str, suffix: Column | str = PAGE_SUFFIX) -> Column:
    """URL of result page n of a search: the search URL itself for page 1, else
    its final '.html' replaced by the suffix template with {n} filled in.

    ``suffix`` is a template string or a Column holding one (a site profile's
    ``next_page_suffix``)."""
    url, n = _col(search_url), _col(page_no)
    template = F.lit(suffix) if isinstance(suffix, str) else suffix
    stem = F.when(url.endswith(".html"), F.left(url, F.length(url) - 5)).otherwise(url)
    later = F.concat(stem, F.replace(template, F.lit("{n}"), n.cast("string")))
    return F.when(n == 1, url).otherwise(later)


def _java_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def key_from_url(url: Column | str, suffix: str = PAGE_SUFFIX) -> tuple[Column, Column]:
    """Invert the result-page URL template: (search_url, page_no) or (NULL, NULL).

    '<stem><head><digits><tail>' gives ('<stem>.html', digits); any other URL
    ending in '.html' is page 1 of itself; anything else (a query string, say)
    has no key.  A page number beyond the int range gives no key.
    """
    u = _col(url)
    head, tail = _split_suffix(suffix)
    later = r"(?s)^(.*)" + _java_quote(head) + r"([0-9]+)" + _java_quote(tail) + r"\z"
    is_later = u.rlike(later)
    n = F.regexp_extract(u, later, 2).try_cast("int")
    search = F.concat(F.regexp_extract(u, later, 1), F.lit(".html"))
    page_no = F.when(is_later, n).when(u.endswith(".html"), F.lit(1))
    search_url = F.when(is_later & n.isNotNull(), search).when(~is_later & u.endswith(".html"), u)
    return search_url, page_no.cast("int")


# -- the same readers as DuckDB SQL, for checking the Spark plans ---------------
# RE2 (DuckDB) reads these patterns exactly as Java regex does: leftmost match,
# greedy with backtracking, case-sensitive, the same literal WS class.

def sql_money(col: str, grouped: bool = False) -> str:
    pattern = MONEY_GROUPED if grouped else MONEY
    return f"TRY_CAST(replace(regexp_extract({col}, '{pattern}', 1), '.', '') AS DOUBLE)"


def sql_long(col: str, pattern: str, default: int | None = None, dots: bool = False) -> str:
    digits = f"regexp_extract({col}, '{pattern}', 1)"
    if dots:
        digits = f"replace({digits}, '.', '')"
    value = f"TRY_CAST({digits} AS BIGINT)"
    return value if default is None else f"coalesce({value}, {default})"


def sql_strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def sql_page_count(count: str, size: str) -> str:
    return f"CAST(({count}::HUGEINT + {size} - 1) // {size} AS BIGINT)"


SQL_LISTING_COLUMNS = f"""
    {sql_money('price_text')} AS price,
    {sql_money('expenses_text')} AS condominium,
    {sql_strip('address_text')} AS address,
    {sql_strip('location_text')} AS neighborhood,
    {sql_long('features_text', AREA)} AS area,
    {sql_long('features_text', BEDROOMS)} AS bedrooms,
    {sql_long('features_text', BATHROOMS, 1)} AS bathrooms,
    {sql_long('features_text', GARAGE)} AS garage"""

SQL_REJECT_REASON = f"""CASE
    WHEN price_text IS NULL THEN 'missing_price'
    WHEN expenses_text IS NULL THEN 'missing_expenses'
    WHEN address_text IS NULL THEN 'missing_address'
    WHEN location_text IS NULL THEN 'missing_location'
    WHEN features_text IS NULL THEN 'missing_features'
    WHEN {sql_money('price_text')} IS NULL THEN 'unparseable_price'
  END"""
