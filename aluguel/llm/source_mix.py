"""Mix document sources to target weights.

Each source gets a target size: its share of the whole by weight, but no more
than ``most_repeats`` times what it has; what is cut off there goes to the other
sources.  A source's documents are dealt into blocks by a hash.  A target of,
say, 2.3 times the source takes every block twice and fills the remainder from a
third permutation, passing over each document that no longer fits; sources of few
documents then exchange single ones to come near their targets.  A splitting tree
divides the drawn blocks among the output shards: at each node the left half of the shards gets a
multivariate-hypergeometric share of every source's blocks, so every shard is a
fair sample of the mixture and the quotas add up exactly.  Permuted blocks are
dealt to the shards by these quotas, and each shard is shuffled on its own."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aluguel import session

BLOCKS = 1024
SHARDS = 64
NEAR = 0.01  # a source this share of its target away from it needs no exchange


def targets(sizes: list[int], weights: list[float], most_repeats: float = 3.0) -> list[float]:
    """Target size of each source: the total of all sizes, shared by weight, with
    no source above ``most_repeats`` times its own size."""
    out, free = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n > 0]
    left = float(sum(sizes))
    while free:
        each = left / sum(weights[i] for i in free)
        full = [i for i in free if each * weights[i] > most_repeats * sizes[i]]
        for i in full or free:
            out[i] = most_repeats * sizes[i] if full else each * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        free = [i for i in free if i not in full]
    return out


def shard_quotas(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by a splitting tree."""
    out = np.zeros((shards, len(blocks)), np.int64)

    def split(first: int, last: int, have: np.ndarray) -> None:
        if last - first == 1:
            out[first] = have
            return
        middle = (first + last) // 2
        drawn = int(have.sum()) * (middle - first) // (last - first)
        left = np.random.default_rng([seed, first, last]).multivariate_hypergeometric(have, drawn, method="marginals")
        split(first, middle, left)
        split(middle, last, have - left)

    split(0, shards, np.array(blocks, np.int64))
    return out


def fill(units: DataFrame, gaps: dict[int, float]) -> tuple[DataFrame, dict[int, float]]:
    """Fill each source's gap with its documents in the order of ``spot``, passing over each that does not fit.

    Returns the stretches of that order and the gaps left, each smaller than any
    document left.  A stretch takes the documents of at most ``room`` between
    ``after`` and ``stop``, where the next one did not fit; NULL is an open end."""
    spark, spot = units.sparkSession, units.schema["spot"].dataType
    schema = StructType().add("source_no", "integer").add("room", "double").add("after", spot).add("stop", spot)
    done, gaps, open_at = [], dict(gaps), dict.fromkeys(gaps)
    while open_at := {i: spot for i, spot in open_at.items() if gaps[i] >= 1}:
        ahead = spark.createDataFrame([(i, gaps[i], after, None) for i, after in open_at.items()], schema).drop("stop")
        fitting = (units.select("source_no", "block", "spot", "mix_size").join(F.broadcast(ahead), "source_no")
                   .filter((F.col("mix_size") > 0) & (F.col("mix_size") <= F.col("room"))
                           & (F.col("after").isNull() | (F.col("spot") > F.col("after")))))
        # Running sums over blocks find the block where the gap is full, those over its documents the place.
        blocks = (fitting.groupBy("source_no", "room", "block", "spot.turn").agg(F.sum("mix_size").alias("n"))
                  .withColumn("filled", F.expr("sum(n) over (partition by source_no order by turn, block"
                                               " rows between unbounded preceding and current row)")))
        full = blocks.groupBy("source_no").agg(F.max("filled").alias("whole"), F.min(F.when(
            F.col("filled") > F.col("room"), F.struct("filled", "block", (F.col("filled") - F.col("n")).alias("before")))).alias("at"))
        stops = (fitting.join(F.broadcast(full.select("source_no", "at.block", "at.before")), ["source_no", "block"])
                 .withColumn("upto", F.col("before") + F.expr("sum(mix_size) over (partition by source_no order by spot"
                                                              " rows between unbounded preceding and current row)"))
                 .filter(F.col("upto") > F.col("room")).groupBy("source_no")
                 .agg(F.min(F.struct("spot", (F.col("upto") - F.col("mix_size")).alias("taken"))).alias("stop")))
        found, after = full.select("source_no", "whole").join(stops, "source_no", "left").collect(), open_at
        open_at = {}
        for r in found:
            done.append((r.source_no, gaps[r.source_no], after[r.source_no], r.stop and r.stop.spot))
            gaps[r.source_no] -= r.stop.taken if r.stop else r.whole
            if r.stop:
                open_at[r.source_no] = r.stop.spot
    return spark.createDataFrame(done, schema), gaps


def _with_changes(units: DataFrame, changes: dict) -> DataFrame:
    """``units`` with ``more`` set anew for the given keys, a few per source."""
    schema = StructType().add("changed_key", units.schema["mix_key"].dataType).add("now", "boolean")
    changed = F.broadcast(units.sparkSession.createDataFrame(list(changes.items()), schema))
    return (units.join(changed, F.col("mix_key") == F.col("changed_key"), "left")
            .withColumn("more", F.coalesce("now", "more")).drop("changed_key", "now"))


def exchange(units: DataFrame, gaps: dict[int, float], goal: list[float], changes: dict) -> dict:
    """Exchange a taken document for one left out, as long as that brings a source nearer to its target.

    Returns ``changes`` (key -> whether the last round takes the document) with the exchanges added."""
    spark, changes = units.sparkSession, dict(changes)
    gaps = {i: gap for i, gap in gaps.items() if abs(gap) > NEAR * goal[i]}
    while gaps:
        ahead = spark.createDataFrame(list(gaps.items()), "source_no int, gap double")
        # One document of each size is enough, so even a large source gives few rows.
        sizes = (_with_changes(units, changes).filter("mix_size > 0").join(F.broadcast(ahead), "source_no")
                 .groupBy("source_no", "more", (F.col("mix_size") + F.when(F.col("more"), F.col("gap")).otherwise(0)).alias("fit"))
                 .agg(F.min("spot").alias("spot")))
        # The best partner of a taken document is the one left out whose size is next to its own plus the gap.
        left_out = F.last(F.when(~F.col("more"), F.struct("fit", "spot")), ignorenulls=True)
        by_source = Window.partitionBy("source_no")
        partners = F.array(left_out.over(by_source.orderBy("fit", "more")), left_out.over(by_source.orderBy(F.desc("fit"), "more")))
        best = (sizes.withColumn("partners", partners).withColumn("partner", F.explode("partners")).filter("more and partner is not null").groupBy("source_no")
                .agg(F.min(F.struct(F.abs(F.col("fit") - F.col("partner.fit")).alias("miss"), "spot", "partner", "fit")).alias("best")))
        found, before, gaps = best.collect(), gaps, {}
        for i, pair in found:
            if pair.miss < abs(before[i]) - 0.5:
                changes |= {pair.spot.mix_key: False, pair.partner.spot.mix_key: True}
                if pair.miss > NEAR * goal[i]:
                    gaps[i] = pair.fit - pair.partner.fit
    return changes


def mix_sources(docs: DataFrame, size: str, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most_repeats: float = 3.0,
                shards: int = SHARDS, seed: int = 17, key: str = "doc_id", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mixture of ``docs`` (distinct keys, a ``size`` column), as two tables.

    The first has one row per document: ``key``, ``size``, ``source_size``,
    ``target`` and ``times``, how often the mixture takes it.  The second has one row per
    taken copy: ``key``, ``copy`` (from 0), ``shard`` and ``place``, the order within the shard.

    Sources in code-point order, NULL last, take the weights in turn.  Documents
    stay whole, so a source misses its target by at most half the size of the
    smallest document that its last round leaves out, and by less where an
    exchange of two documents helps.  Documents of size 0 go with the full rounds
    of their source.  The same rows, parameters and seed give the same mixture in
    any partitioning."""
    spark = docs.sparkSession
    units = session.stage(docs.select(
        F.col(key).alias("mix_key"), F.col(source).alias("mix_source"), F.col(size).cast("long").alias("mix_size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BLOCKS)).cast("int").alias("block"))
        .withColumn("spot", F.struct(F.xxhash64("block", "mix_source").alias("turn"), "block", F.xxhash64("mix_key").alias("place"), "mix_key")),
        "mix-sizes")
    # One row per source: the mixture's own configuration.
    found = sorted(units.groupBy("mix_source").agg(F.sum("mix_size").alias("n")).collect(),
                   key=lambda r: (r.mix_source is None, (r.mix_source or "").encode()))
    names, sizes = [r.mix_source for r in found], [r.n for r in found]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], most_repeats)
    rounds = [int(t // n) if n else 0 for t, n in zip(goal, sizes)]
    plan = spark.createDataFrame(
        [(i, s, n, t, r, t - r * n) for i, (s, n, t, r) in enumerate(zip(names, sizes, goal, rounds))],
        "source_no int, plan_source string, source_size long, target double, rounds int, rest double")
    units = units.join(plan, F.col("mix_source").eqNullSafe(F.col("plan_source"))).drop("plan_source")

    # The last, partial round takes documents in permuted order, passing over those that do not fit.
    stretches, gaps = fill(units, {i: t - r * n for i, (t, r, n) in enumerate(zip(goal, rounds, sizes)) if n})
    here = ((F.col("source_no") == F.col("in_source")) & (F.col("mix_size") <= F.col("room"))
            & (F.col("after").isNull() | (F.col("spot") > F.col("after"))) & (F.col("stop").isNull() | (F.col("spot") < F.col("stop"))))
    units = units.join(F.broadcast(stretches.withColumnRenamed("source_no", "in_source")), here, "left")
    units = session.stage(units.withColumn("more", F.col("in_source").isNotNull()).drop(*stretches.columns[1:], "in_source"), "mix-units")
    # The smallest document left is larger than the gap; it is taken where that comes nearer to the target.
    least = (units.filter(~F.col("more") & (F.col("mix_size") > 0)).groupBy("source_no")
             .agg(F.min(F.struct("mix_size", "spot")).alias("least")).collect())
    changes = {}
    for i, (smallest, spot) in least:
        if smallest < 2 * gaps.get(i, 0):
            changes[spot.mix_key] = True
            gaps[i] -= smallest
    changes = exchange(units, gaps, goal, changes)
    units = _with_changes(units, changes).withColumn("times", F.col("rounds") + F.col("more").cast("int"))

    # The blocks really taken, numbered within their source in permuted order, and the shard of each by the quotas.
    copies = F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("copy")
    taken = units.filter("times > 0").select("mix_key", "source_no", "block", copies)
    drawn = session.stage(taken.select("source_no", "block", "copy").distinct(), "mix-drawn")
    counts = {r.source_no: r.n for r in drawn.groupBy("source_no").agg(F.count("*").alias("n")).collect()}
    quotas = shard_quotas([counts.get(i, 0) for i in range(len(found))], shards, seed) if found else np.zeros((shards, 0), np.int64)
    limits = spark.createDataFrame([(i, [int(x) for x in np.cumsum(quotas[:, i])]) for i in range(len(found))],
                                   "source_no int, limits array<long>")
    places = (drawn.withColumn("turn", F.expr(f"row_number() over (partition by source_no order by xxhash64(block, copy, {seed}), block, copy) - 1"))
              .join(limits, "source_no")
              .select("source_no", "block", "copy", F.expr("size(filter(limits, x -> x <= turn))").alias("shard")))
    taken = taken.join(places, ["source_no", "block", "copy"]).select(
        F.col("mix_key").alias(key), "copy", "shard", F.xxhash64("mix_key", "copy", F.lit(seed)).alias("place"))
    return units.select(F.col("mix_key").alias(key), F.col("mix_size").alias("size"), "source_size", "target", "times"), taken


def mixed_documents(docs: DataFrame, taken: DataFrame, shards: int = SHARDS, parts: int = 1, key: str = "doc_id") -> DataFrame:
    """The mixture itself: ``docs`` as often as it takes them, each shard in its own random order.

    A shard fills ``parts`` partitions, one after the other in that order, so a
    large mixture is written by ``shards * parts`` tasks."""
    # Places are spread evenly over all 64-bit numbers.
    part = F.least(F.floor((F.col("place") / 2.0**64 + 0.5) * parts), F.lit(parts - 1))
    places = taken.select(F.col(key).alias("mix_key"), (F.col("shard") * parts + part).cast("int").alias("mix_part"), F.col("place").alias("mix_place"))
    return (docs.join(places, F.col(key).eqNullSafe(F.col("mix_key")))
            .repartitionById(shards * parts, F.col("mix_part")).sortWithinPartitions("mix_place", "mix_key")
            .select(*docs.columns))
