"""Quality rules whose cutoffs keep a proven limit on false rejections.

Each document gets a severity: the largest of its rule signals, each divided by
the level that the rule calls normal.  Documents labelled good form a holdout per
stratum (language).  Going from the loosest cutoff to the strictest, the number
of good documents that a cutoff would reject is tested against the exact
binomial distribution at the allowed rate, and a stratum's tests end with its
first failure, so each stratum needs no further correction for the number of
cutoffs tried (fixed-sequence testing); the error level is divided among the
strata (Bonferroni).  With probability ``1 - error`` no stratum loses more than
``false_rejection`` of its good documents.  Among the proven cutoffs, the one
that separates the labels best is used; a stratum without proof rejects nothing.

Everything is built of column expressions and aggregations."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aluguel.llm.text import UPPER, WHITE_SPACE, count_of, words

SYMBOLS = "#*$%&|<>"
# Signal -> the level from which it counts as 1 in the severity.
NORMAL = {"symbols_per_word": 0.25, "shouts_per_word": 0.25, "capital_share": 0.3,
          "repeated_line_share": 0.3, "repeated_word_share": 0.3}
# Cutoffs on the severity, from the loosest to the strictest: 16, 16 / 2 ** 0.25, ... , 0.25.
STEPS = 24


def _repeated_words(text: Column, size: int = 3) -> Column:
    """Words that lie in a window of ``size`` words which the text has twice or more."""
    # transform over a one-element array names an intermediate value, so it is computed once.
    def named(value: Column, use) -> Column:
        return F.element_at(F.transform(F.array(value), use), 1)

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - (size - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)]))

    def covered(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = named(ordered, lambda s: F.filter(F.transform(s, lambda x, i: F.when(
            (x["h"] == F.get(s, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(s, i - 1)["h"])), x["i"])), lambda x: x.isNotNull()))
        start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.array_sort(twice), start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(size), i - a["last"])).alias("n")), lambda a: a["n"])

    return named(words(text), lambda w: named(windows(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))).cast("long")


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use, over the whole text (NULL: none).

    ``n_words``; ``word_chars``, code points within words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``,
    words within three-word windows found twice or more; ``severity``.  Columns of
    these names, and ``n_lines``, ``n_shouts`` and ``n_capitals``, are replaced or dropped."""
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)
    out = docs.withColumns({
        "n_words": F.size(words(t)).cast("long"),
        "word_chars": F.length(F.translate(t, WHITE_SPACE, "")).cast("long"),
        "n_symbols": count_of(t, SYMBOLS),
        "n_dup_lines": F.element_at(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), 1).cast("long"),
        "n_repeat_words": _repeated_words(t),
        "n_lines": (F.length(t) - F.length(F.translate(t, "\n", "")) + 1).cast("long"),
        "n_shouts": count_of(t, "!"),
        "n_capitals": count_of(t, UPPER)})
    per = {"symbols_per_word": ("n_symbols", "n_words"), "shouts_per_word": ("n_shouts", "n_words"),
           "capital_share": ("n_capitals", "word_chars"), "repeated_line_share": ("n_dup_lines", "n_lines"),
           "repeated_word_share": ("n_repeat_words", "n_words")}
    signals = [F.col(a) / F.greatest(F.col(b), F.lit(1)) / NORMAL[name] for name, (a, b) in per.items()]
    return out.withColumn("severity", F.greatest(*signals)).drop("n_lines", "n_shouts", "n_capitals")


def _log_factorial(n: Column) -> Column:
    """ln n!: the sum of logarithms up to 16, Stirling's series (error under 1e-12) beyond."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(x * 6.283185307179586) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    table = F.array(*[F.lit(sum(log(k) for k in range(2, m + 1)) * 1.0) for m in range(17)])
    return F.when(n <= 16, F.get(table, F.least(n, F.lit(16)).cast("int"))).otherwise(series)


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(at most ``k`` of ``n``) at the given rate, exact to rounding for k up to n * rate (1 beyond it).

    Terms shrink from k downwards, and those 14 standard deviations below k are
    too small to change a double, so their number stays small for any n."""
    k, n = k.cast("long"), n.cast("long")
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * log(rate) + (n - k) * log(1 - rate))
    steps = F.least(k, F.ceil(14 * F.sqrt(n * rate * (1 - rate))) + 40)
    odds = (1 - rate) / rate
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), steps), F.struct(top.alias("term"), F.lit(0.0).alias("sum")),
                        lambda a, i: F.struct((a["term"] * (k - i) / (n - k + i + 1) * odds).alias("term"),
                                              (a["sum"] + a["term"]).alias("sum")), lambda a: a["sum"])
    return F.when(k > n * rate, F.lit(1.0)).otherwise(F.least(total, F.lit(1.0)))


def proven_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejection: float = 0.05,
                   error: float = 0.1, key: str = "doc_id", quality: str = "quality") -> DataFrame:
    """Per stratum, the severity from which documents are rejected: ``cut_stratum``, ``cutoff`` (NULL: none is proven).

    ``measured`` has ``key``, ``stratum`` and ``severity``; ``labels`` has ``key`` and ``quality``
    (1 good, 0 bad; rows with another value or a NULL key take no part).  A NULL stratum is one of its own."""
    # Step s holds the documents that cutoff s rejects and looser ones do not.
    step = F.least(F.greatest(F.ceil((F.log2(F.lit(16.0)) - F.log2("severity")) * 4), F.lit(0)), F.lit(STEPS + 1)).cast("int")
    step = F.when(F.col("severity") > 0, step).otherwise(STEPS + 1)
    marks = labels.filter(F.col(quality).isin(0, 1)).select(F.col(key).alias("label_key"), F.col(quality).alias("label"))
    counts = (measured.select(F.col(key).alias("label_key"), F.col(stratum).alias("cut_stratum"), step.alias("step"))
              .join(marks, "label_key").groupBy("cut_stratum", "step")
              .agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad")))
    every = counts.select("cut_stratum").distinct().select("cut_stratum", F.explode(F.sequence(F.lit(0), F.lit(STEPS + 1))).alias("step"))
    counts = every.join(counts.withColumnRenamed("cut_stratum", "s").withColumnRenamed("step", "t"),
                        F.col("cut_stratum").eqNullSafe(F.col("s")) & (F.col("step") == F.col("t")), "left")
    # At most STEPS + 2 rows a stratum from here on.
    so_far = "over (partition by cut_stratum order by step rows between unbounded preceding and current row)"
    tests = counts.select(
        "cut_stratum", "step", F.expr(f"sum(coalesce(good, 0)) {so_far}").alias("lost"), F.expr(f"sum(coalesce(bad, 0)) {so_far}").alias("caught"),
        F.expr("sum(coalesce(good, 0)) over (partition by cut_stratum)").alias("n_good"),
        F.expr("sum(coalesce(bad, 0)) over (partition by cut_stratum)").alias("n_bad")).filter(F.col("step") <= STEPS)
    strata = counts.agg(F.count_distinct(F.struct("cut_stratum")).alias("strata"))
    level = F.lit(error) / F.greatest(F.col("strata"), F.lit(1))
    tests = tests.join(F.broadcast(strata)).withColumn("passes", binomial_tail(F.col("lost"), F.col("n_good"), false_rejection) <= level)
    tests = tests.withColumn("proven", F.expr(f"bool_and(passes) {so_far}"))
    gain = F.col("caught") / F.greatest("n_bad", F.lit(1)) - 4 * F.col("lost") / F.greatest("n_good", F.lit(1))
    best = F.max_by("step", F.struct(gain, -F.col("step")))
    return (tests.filter("proven").groupBy("cut_stratum").agg(best.alias("step"))
            .select("cut_stratum", F.pow(F.lit(2.0), 4 - F.col("step") / 4).alias("cutoff")))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang", least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """``measured`` with ``base_failed`` (under ``least_words`` words, or more than
    ``most_repeated`` percent of them repeated) and ``kept``: neither that nor at its stratum's cutoff.
    Columns ``cut_stratum`` and ``cutoff`` of ``measured`` are dropped."""
    measured = measured.drop("cut_stratum", "cutoff")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("cut_stratum")), "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(F.col("severity") < F.col("cutoff"), F.lit(True)))
            .drop("cut_stratum", "cutoff"))
