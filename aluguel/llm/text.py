"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The text's runs of characters other than ASCII white space (NULL: none)."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are among the given ones."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the ``used`` columns and all others in one struct, ``others``,
    so that columns an operator adds cannot clash with them (see ``bring_back``)."""
    names = [c for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in names]).alias("others"))


def bring_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, those that ``set_aside`` put away included."""
    away = docs.schema["others"].dataType.names
    return docs.select(*[(F.col("others").getField(c) if c in away else F.col(c)).alias(c) for c in columns])
