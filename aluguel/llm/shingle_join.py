"""Near-duplicate texts: all pairs whose word-shingle sets reach a Jaccard similarity.

The join is exact and built on a token-group matrix.  Texts with equal sets
count as one.  Each set's shingles are ordered the same way everywhere, widely
shared ones last, and a set's first few - as many as two similar sets cannot all
differ in - stand for it.

1. Sets that share such a shingle with one leading set are compared with it, and
   those that are similar form groups.  A family of near copies thus becomes one
   group by as many comparisons as it has members.
2. The matrix holds, for each group, the union of its members' first shingles.
   How many of a set's own shingles are in a group's union limits its overlap
   with every member, so most groups are ruled out unopened.
3. Only groups that could still hold a similar set are opened: the set is
   compared with the members that share a shingle with it.

The groups and links found that way give the components of the whole link graph."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aluguel import session
from aluguel.llm.components import connected
from aluguel.llm.shingles import shingle_sets

# Widely shared shingles are told by counts in this many cells over all documents.
CELL_BITS = 18
BROADCAST_IDS = 4_000_000
_WIDE = np.uint64(1 << 62)


def _cells(sets: np.ndarray) -> np.ndarray:
    return (sets >> np.uint64(62 - CELL_BITS)).astype(np.int64)


def _sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """Sets of one batch (column 1 is the text) as sorted 62-bit values."""
    return [np.unique(s >> np.uint64(2)) for s in shingle_sets(batch.column(1).to_pylist(), words)]


def wide_cells(docs: DataFrame, words: int) -> np.ndarray:
    """Which cells hold many more shingles than chance would put there.

    Every task adds up its own documents, so what is shuffled and returned has
    the same small size for any number of documents."""
    part = 4096

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            total += np.bincount(_cells(np.concatenate([np.empty(0, np.uint64), *_sets(batch, words)])), minlength=1 << CELL_BITS)
        if total.any():
            yield rows(dict(enumerate(total.reshape(-1, part))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[k] = total.get(k, 0) + np.frombuffer(raw.as_buffer(), np.int64)
        yield rows(total)

    def rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(parts), pa.int32()), pa.array([v.tobytes() for v in parts.values()], pa.binary())],
                               names=["part", "counts"])

    schema = "part int, counts binary"
    counted = docs.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    total = np.zeros((1 << CELL_BITS) // part * part, np.int64).reshape(-1, part)
    for row in counted.collect():
        total[row.part] = np.frombuffer(row.counts, np.int64)
    total = total.ravel()
    usual = float(np.median(total))
    return total > usual + 6 * usual**0.5 + 8


def _first_shingles(docs: DataFrame, words: int, percent: int, wide: np.ndarray) -> DataFrame:
    """Per document: ``id``, ``n`` (size of its set), ``set_key``, ``first``
    (its first shingles in the common order) and ``last``, the last of these."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, first = _sets(batch, words), []
            for s in sets:
                ordered = np.sort(np.where(wide[_cells(s)], s | _WIDE, s))
                first.append(ordered[:len(s) + percent * len(s) // -100 + 1] if len(s) else ordered)
            sizes = np.array([len(f) for f in first], np.int64)
            flat = np.concatenate([np.empty(0, np.uint64), *first]).view(np.int64)
            yield pa.record_batch([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat)),
                pa.array([int(f[-1]) if len(f) else None for f in first], pa.int64())],
                names=["id", "n", "set_key", "first", "last"])

    return docs.mapInArrow(convert, "id long, n long, set_key binary, first array<long>, last long")


class _Verifier:
    """Compares pairs of documents by their full sets."""

    def __init__(self, docs: DataFrame, words: int, percent: int):
        self._docs, self._words, self._percent = docs, words, percent

    def similar(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that reach the similarity, staged."""
        spark, words, made = self._docs.sparkSession, self._words, []
        pairs = session.stage(pairs.select("a", "b"), "pairs", made)
        session.release_shuffles(spark)
        ids = session.stage(pairs.select("a").union(pairs.select("b")).distinct(), "pair-ids", made)
        # Few enough ids go to every executor, so texts need no shuffle; more are joined by shuffle.
        ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
        texts = self._docs.join(ids, F.col("id") == F.col("a"), "left_semi")

        def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = _sets(batch, words)
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                flat = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
                yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["id", "s"])

        sets = session.stage(texts.mapInArrow(convert, "id long, s array<long>"), "pair-sets", made)
        both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("s").alias("sa")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("s").alias("sb")), "b"))
        shared = F.size(F.array_intersect("sa", "sb"))
        similar = session.stage(both.select("a", "b", shared.alias("i"), (F.size("sa") + F.size("sb")).alias("s"))
                                .filter(f"100 * i >= {self._percent} * (s - i)").select("a", "b"), "similar")
        _finish(spark, made)
        return similar


def _finish(spark: SparkSession, made: list[str]) -> None:
    """Free the disk space of tables and shuffles that nothing reads any more."""
    session.remove_staged(spark, made)
    session.release_shuffles(spark)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the
    smallest key reachable over links, the document's own included.

    Two documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` percent of their union.  A text of fewer words has one
    shingle, its whole word sequence; one without words, or NULL, has none and
    links with nothing.  Keys must be distinct integers."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    spark, read_once, made = docs.sparkSession, [], []
    firsts = session.stage(_first_shingles(docs, words, percent, wide_cells(docs, words)), "first-shingles", read_once)
    verify = _Verifier(docs, words, percent)

    # Documents with equal sets: the smallest key stands for all.
    keys = session.stage(firsts.select("id", "n", "set_key"), "set-keys")
    same = session.stage(keys.filter("n > 0").groupBy("set_key").agg(F.min("id").alias("rep")), "equal-sets")
    reps = session.stage(firsts.join(same, F.col("id") == F.col("rep"), "left_semi").drop("set_key"), "representatives", made)
    _finish(spark, read_once)
    # Most shingles occur in one set only: until those are gone, rows carry nothing but shingle and id.
    tokens = reps.select("id", F.explode("first").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("df")).filter("df > 1").select("token")
    postings = session.stage(tokens.join(shared, "token").join(reps.select("id", "n", "last", F.size("first").alias("p")), "id"), "postings", made)
    session.release_shuffles(spark)
    fits = f"100 * least(n, m) >= {percent} * greatest(n, m)"
    sizes = reps.select("id", "n", "last", "first")

    # 1. Groups: every set against the leading set of each of its shingles.
    lead = postings.groupBy("token").agg(F.min(F.struct("id", "n")).alias("lead"))
    pairs = (postings.join(lead, "token").withColumn("m", F.col("lead.n")).filter(fits)
             .select(F.col("lead.id").alias("a"), F.col("id").alias("b")).filter("a <> b").distinct())
    links = verify.similar(_within_bounds(pairs, sizes, percent))
    groups = connected(links)

    # 2. The matrix of shingles and groups; only shingles of two or more groups matter.
    members = (postings.join(groups, F.col("id") == F.col("node"), "left")
               .select("token", "id", "n", "last", "p", F.coalesce("component", "id").alias("g")))
    matrix = members.groupBy("token", "g").agg(F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("last").alias("most_last"))
    several = matrix.groupBy("token").agg(F.count("*").alias("k")).filter("k > 1").select("token")
    members = session.stage(members.join(several, "token"), "members", made)
    matrix = matrix.join(several, "token").withColumnRenamed("g", "other")
    least = f"greatest(least_n, {percent} * n / 100)"
    # Of two similar sets, the one whose first shingles end earlier sees all that they share up to there.
    opened = (members.join(matrix, "token").filter("g <> other and last <= most_last")
              .filter(f"100 * most_n >= {percent} * n and 100 * n >= {percent} * least_n")
              .groupBy("id", "n", "p", "other").agg(F.count("*").alias("hits"), F.min("least_n").alias("least_n"))
              .filter(f"(hits + n - p) * {100 + percent} >= {percent} * (n + {least})")
              .select(F.col("id").alias("query"), "other"))

    # 3. Open the groups that are left.
    queries = members.select(F.col("id").alias("query"), "token", F.col("n").alias("m"), F.col("last").alias("query_last"), F.col("p").alias("query_p"))
    pairs = (queries.join(opened, "query").join(members, (members["token"] == queries["token"]) & (members["g"] == F.col("other")))
             .filter(f"{fits} and query_last <= last").groupBy("query", "id", "m", "n", "query_p").agg(F.count("*").alias("hits"))
             .filter(f"(hits + m - query_p) * {100 + percent} >= {percent} * (n + m)")
             .select(F.least("query", "id").alias("a"), F.greatest("query", "id").alias("b")).distinct())
    groups = connected(links.union(verify.similar(pairs)))
    _finish(spark, made)

    return (keys.join(same, "set_key", "left")
            .join(groups, F.col("rep") == F.col("node"), "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "rep", "id").alias("component_id")))


def _within_bounds(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose first shingles leave room for the similarity."""
    a, b = (sizes.toDF(side, f"n{side}", f"last{side}", f"first{side}") for side in "ab")
    hits = F.size(F.array_intersect("firsta", "firstb"))
    rest = F.when(F.col("lasta") <= F.col("lastb"), F.col("na") - F.size("firsta")).otherwise(F.col("nb") - F.size("firstb"))
    return (pairs.join(a, "a").join(b, "b")
            .filter((hits + rest) * (100 + percent) >= percent * (F.col("na") + F.col("nb"))).select("a", "b"))
