"""Edge cases of the Column readers: money, feature counts, titles, trimming, URLs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aluguel.functions import text
from aluguel.operators import cards

NBSP = " "


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


MONEY = [
    ("R$ 1.500", 1500.0), ("R$ 1.500,50", 1500.0), ("R$ 1..500", 1500.0), ("R$850", 850.0),
    ("R$" + NBSP + "2.300", 2300.0), ("R$ 1.250.000", 1250.0), ("R$ 1500.50", 150050.0), ("R$ 00", 0.0),
    ("R$ 5 ou R$ 900", 900.0), ("R$ 450 Condomínio R$ 80 IPTU", 450.0), ("R$ 5", None), ("R$ 0", None),
    ("R$ 9,90", None), ("r$ 900", None), ("Consultar preço", None), ("", None), (None, None),
    ("R$ 1.500 /mês", 1500.0), ("A partir de R$ 5 ou R$ 900", 900.0),
]

MONEY_GROUPED = [
    ("R$ 1.250.000", 1250000.0), ("R$ 1500.50", 1500.0), ("R$ 1.500,50", 1500.0), ("R$ 5", 5.0),
    ("A partir de R$ 5 ou R$ 900", 5.0), ("r$ 900", None), ("Consultar preço", None), ("", None), (None, None),
    ("R$ 7 Condomínio", 7.0), ("Condomínio R$ 1.679 · IPTU R$ 248", 1679.0), ("R$ 1.200,00", 1200.0),
]

# (features text, area, bedrooms, bathrooms, garage)
FEATURES = [
    ("70 m² tot. 2 quartos 1 ban. 1 vaga", 70, 2, 1, 1),
    ("120m²\n3 quartos\n2 banheiros\n2 vagas", 120, 3, 2, 2),
    ("1 quarto", None, 1, 1, None),
    ("", None, None, 1, None),
    (None, None, None, 1, None),
    ("1.200 m²", 200, None, 1, None),
    ("45,5 m²", 5, None, 1, None),
    ("1.020 m²", 20, None, 1, None),
    ("360 m² tot. 120 m² útil", 360, None, 1, None),
    ("50 a 80 m² 2 a 3 quartos", 80, 3, 1, None),
    ("70 m2 3 Quartos", None, None, 1, None),
    ("4 bancos", None, None, 4, None),
    ("2 ban", None, None, 1, None),
    ("2 ban\n1 vaga", None, None, 1, 1),
    ("2 ban 1 vaga", None, None, 2, 1),
    ("0 banheiros 0 vagas", None, None, 0, 0),
    ("3\nquartos", None, 3, 1, None),
    ("2 Vagas", None, None, 1, None),
    ("99999999999999999999 m² 99999999999999999999 ban.", None, None, 1, None),
    ("70" + NBSP + "m²", 70, None, 1, None),
]


@pytest.mark.parametrize("grouped,cases", [(False, MONEY), (True, MONEY_GROUPED)])
def test_parse_money(spark, grouped, cases):
    got = one_column(spark, [c[0] for c in cases], lambda c: text.parse_money(c, grouped))
    assert got == [c[1] for c in cases]


def test_feature_readers(spark):
    df = spark.createDataFrame([(c[0],) for c in FEATURES], "features_text string")
    fields = cards.extract_fields("features_text")
    rows = df.select(*[fields[k].alias(k) for k in ("area", "bedrooms", "bathrooms", "garage")]).collect()
    assert [tuple(r) for r in rows] == [c[1:] for c in FEATURES]


def test_feature_pattern_order_does_not_matter(spark):
    df = spark.createDataFrame([(c[0],) for c in FEATURES], "features_text string")
    forward = cards.extract_fields("features_text")
    backward = cards.extract_fields("features_text", dict(reversed(list(cards.FEATURE_PATTERNS.items()))))
    a = df.select(*[forward[k].alias(k) for k in sorted(forward)]).collect()
    b = df.select(*[backward[k].alias(k) for k in sorted(backward)]).collect()
    assert a == b


def test_area_grouped(spark):
    cases = [("1.200 m²", 1200), ("45,5 m²", 45), ("1.020 m²", 1020), ("360 m² tot. 120 m² útil", 360),
             ("70 m2", None), (None, None)]
    assert one_column(spark, [c[0] for c in cases], lambda c: text.parse_area(c, True)) == [c[1] for c in cases]


TITLES = [
    ("0 Imóveis", 0, 0), ("1 Imóvel", 1, 1), ("20 Imóveis", 20, 1), ("21 Imóveis", 21, 2),
    ("137 Imóveis", 137, 7), ("1.234 Imóveis", 1, 1), ("Imóveis de 2 quartos em X: 90", 2, 1),
    ("Nenhum imóvel encontrado", None, None), (None, None, None), ("  40.495 Imóveis para alugar no Brasil ", 40, 2),
    ("99999999999999999999 Imóveis", None, None),
]


def test_result_and_page_count(spark):
    df = spark.createDataFrame([(t[0],) for t in TITLES], "t string")
    count = text.result_count("t")
    rows = df.select(count, text.page_count(count, 20)).collect()
    assert [tuple(r) for r in rows] == [t[1:] for t in TITLES]


def test_result_count_grouped(spark):
    cases = [("1.234 Imóveis", 1234), ("40.495 Imóveis para alugar no Brasil", 40495), ("137 Imóveis", 137),
             ("Imóveis de 2 quartos em X: 90", 2), ("0 Imóveis", 0), ("Nenhum imóvel encontrado", None)]
    got = one_column(spark, [c[0] for c in cases], lambda c: text.result_count(c, grouped=True))
    assert got == [c[1] for c in cases]


def test_strip_text_matches_python(spark):
    values = [" \t Rua A, 1 \n", NBSP + "Centro" + "　", "", "   ", None, "\x1c x \x85", "a  b", "  z"]
    got = one_column(spark, values, text.strip_text)
    assert got == [None if v is None else v.strip() for v in values]


def test_strip_set_is_python_whitespace():
    assert sorted(map(ord, text.WS_CHARS)) == [i for i in range(0x110000) if chr(i).isspace()]


def test_page_urls_and_their_inverse(spark):
    search = "https://x.example/imoveis-aluguel-centro.html"
    rows = [(search, n) for n in (1, 2, 37)]
    df = spark.createDataFrame(rows, "search_url string, page_no int")
    urls = [r[0] for r in df.select(text.page_url("search_url", "page_no")).collect()]
    assert urls == [search, search[:-5] + "-pagina-2.html", search[:-5] + "-pagina-37.html"]
    back = spark.createDataFrame([(u,) for u in urls], "url string")
    s, n = text.key_from_url("url")
    assert [tuple(r) for r in back.select(s, n).collect()] == rows


def test_key_from_odd_urls(spark):
    cases = [
        ("https://a.example/x.html?page=2", None, None),
        ("http://a.example/x-pagina-3.html", "http://a.example/x.html", 3),
        ("https://a.example/x-pagina-99999999999.html", None, None),
        ("https://a.example/x-PAGINA-3.html", "https://a.example/x-PAGINA-3.html", 1),
        ("https://a.example/x", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "url string")
    s, n = text.key_from_url("url")
    assert [tuple(r) for r in df.select(s, n).collect()] == [c[1:] for c in cases]
