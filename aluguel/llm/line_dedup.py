"""Drop lines that an earlier document already holds, batch after batch.

The lines seen so far are kept as sorted runs of line hashes, each with the
document that holds the line first.  A new batch is merge-joined against the
runs, loses the lines it finds there, and adds a run of its own new lines.  Once
a level has ``fanout`` runs they are merged into one run of the next level, so a
batch meets few runs however many came before, and each hash is rewritten only
once per level."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aluguel import session
from aluguel.llm.chunks import map_batches
from aluguel.llm.text import LOWER, UPPER, WHITE_SPACE

LEAST_CHARS = 10
HASH = ["line_hash", "line_check"]


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: the stripped line, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


class LineRuns:
    """The lines of all batches added so far, as levelled sorted runs.

    ``levels[k]`` lists the runs (Parquet tables in the shared checkpoint folder)
    that hold about ``fanout ** k`` batches each."""

    def __init__(self, spark: SparkSession, fanout: int = 4, least_chars: int = LEAST_CHARS):
        self._spark, self._fanout, self._least = spark, fanout, least_chars
        self.levels: list[list[DataFrame]] = [[]]

    def _run(self, lines: DataFrame, made: list[str] | None = None) -> DataFrame:
        ordered = lines.repartition("line_hash").sortWithinPartitions(*HASH)
        return session.stage(ordered, "line-run", made)

    def known(self) -> DataFrame | None:
        """Hashes of every line seen, with the document that keeps the line."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Take in a batch; one row per document that loses lines:
        ``line_doc`` (its key) and ``dropped``, the 0-based positions of lines
        that another document holds first.

        A NULL or empty text is one empty line.  Lines under ``least_chars`` code
        points always stay, and so do lines repeated only within their document.
        Within a batch the smallest key keeps a line; a document whose key is NULL
        comes after all others.  Keys must be distinct."""
        line_no = F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("line_no", "line")
        lines = (docs.select(F.col(key).alias("line_doc"), line_no)
                 .select("line_doc", "line_no", line_key(F.col("line")).alias("line"))
                 .filter(F.length("line") >= self._least)
                 .select("line_doc", "line_no", F.xxhash64("line").alias("line_hash"),
                         F.xxhash64(F.lit("line"), "line").alias("line_check")))
        lines = session.stage(lines, "lines")
        first = lines.groupBy(*HASH).agg(F.min("line_doc").alias("keeper"))
        before = self.known()
        new = first if before is None else first.join(before.hint("merge"), HASH, "left_anti")
        self.levels[0].append(self._run(new))
        self._compact()
        dropped = (lines.join(self.known().hint("merge"), HASH)
                   .filter(~F.col("keeper").eqNullSafe(F.col("line_doc")))
                   .groupBy("line_doc").agg(F.sort_array(F.collect_list("line_no")).alias("dropped")))
        return session.stage(dropped, "line-drops")

    def _compact(self) -> None:
        for k, level in enumerate(self.levels):
            if len(level) >= self._fanout:
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(self._run(reduce(DataFrame.union, level)))
                self.levels[k] = []


def without_lines(docs: DataFrame, dropped: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that ``LineRuns.add`` reports, plus ``n_lines``
    (before) and ``n_dropped``.  The lines that stay are unchanged.  Columns of these
    names, and ``dropped`` and ``line_doc``, are replaced or dropped."""
    docs = docs.drop("n_lines", "n_dropped", "dropped", "line_doc")
    # Documents that lose lines are a share of all, so their list is joined by shuffle at any size.
    joined = docs.join(dropped.hint("merge"), F.col(key) == F.col("line_doc"), "left").drop("line_doc")
    names = docs.columns
    at = names.index(text)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts, gone = [], [], []
        for value, drop in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            lines = (value or "").split("\n")
            out = set(drop or ())
            texts.append("\n".join([x for i, x in enumerate(lines) if i not in out]) if out else value)
            counts.append(len(lines))
            gone.append(len(out))
        columns = batch.columns[:-1]
        columns[at] = pa.array(texts, batch.schema.types[at])
        return pa.record_batch([*columns, pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                               names=[*names, "n_lines", "n_dropped"])

    schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    for field in schema.fields:
        field.nullable = True
    return map_batches(joined, convert, schema)


def drop_repeated_lines(docs: DataFrame, batches: int = 4, fanout: int = 4, least_chars: int = LEAST_CHARS,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take a whole table in as ``batches`` batches of ascending keys, so that each
    repeated line stays only in the document with the smallest key."""
    runs = LineRuns(docs.sparkSession, fanout, least_chars)
    bounds = docs.select(F.percentile_approx(key, [i / batches for i in range(1, batches)], 1000).alias("b")).first()["b"]
    bounds = sorted(set(bounds or []))
    # Plain bounds on the key reach the scan, so a batch skips the parts of a table that hold other keys.
    ranges = [F.col(key) >= F.lit(low) for low in bounds]
    ranges = [a & b for a, b in zip([F.lit(True), *ranges], [*(F.col(key) < F.lit(high) for high in bounds), F.lit(True)])]
    ranges[-1] = ranges[-1] | F.col(key).isNull()
    dropped = [runs.add(docs.filter(keys), key, text) for keys in ranges]
    return without_lines(docs, reduce(DataFrame.union, dropped), key, text)
