"""Connected components of a table of links, by alternating star joins.

Each pass links every node's larger neighbours, then its smaller ones, to the
smallest node around it, so any chain of links shrinks to a star within a few
passes.  Nothing is gathered per node: minima are aggregations, and links of a
node with very many neighbours stay spread over the tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aluguel import session


def connected(links: DataFrame) -> DataFrame:
    """``links`` (a, b) -> one row per linked node but the smallest of each
    component: ``node``, ``component`` (that smallest node)."""
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = session.stage(edges, "links")
    before = _content(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        edges = session.stage(small, "links")
        now = _content(edges)
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def _content(edges: DataFrame) -> tuple:
    """Tells whether two tables of distinct links hold the same ones."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
