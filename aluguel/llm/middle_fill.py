"""Texts rearranged so that a model learns to fill in their middle.

Texts are cut at line boundaries.  Each text has a learned index of its
boundaries: straight segments that give a boundary's offset from its rank to
within ``MAX_ERROR`` characters, and the small remainder of each, so that any cut
is one prediction and one correction.  The same index serves any number of draws."""

from __future__ import annotations

import sys
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The index is built in Python workers, which receive this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MAX_ERROR = 127  # characters; remainders then fit in a byte

SEGMENT_TYPE = T.StructType().add("first", T.LongType()).add("offset", T.LongType()).add("slope", T.DoubleType())
INDEX_TYPE = (T.StructType().add("n_lines", T.LongType()).add("segments", T.ArrayType(SEGMENT_TYPE))
              .add("remainders", T.ArrayType(T.ByteType())))
_SEGMENT = pa.struct([("first", pa.int64()), ("offset", pa.int64()), ("slope", pa.float64())])


def boundaries(text: str) -> list[int]:
    """Offsets of a text's start and of the end of every line (a line includes its line end)."""
    ends = [0, *accumulate(len(line) + 1 for line in text.split("\n"))]
    ends[-1] -= 1  # the last line has no line end
    return ends[:-1] if len(ends) > 1 and ends[-1] == ends[-2] else ends


def fit_segments(offsets: list[int]) -> tuple[list[dict], list[int]]:
    """Segments through rising offsets, each as long as one slope keeps every
    error within MAX_ERROR, and what each prediction must be corrected by."""
    segments, remainders, first = [], [], 0
    while first < len(offsets):
        base, low, high, end = offsets[first], 0.0, float("inf"), first + 1
        while end < len(offsets):
            rise, run = offsets[end] - base, end - first
            # half a character of room for rounding
            narrower = max(low, (rise - MAX_ERROR + 0.5) / run), min(high, (rise + MAX_ERROR - 0.5) / run)
            if narrower[0] > narrower[1]:
                break
            (low, high), end = narrower, end + 1
        slope = (low + high) / 2 if end > first + 1 else 0.0
        segments.append({"first": first, "offset": base, "slope": slope})
        remainders += [offsets[k] - base - int(slope * (k - first)) for k in range(first, end)]
        first = end
    return segments, remainders


@F.arrow_udf(INDEX_TYPE)
def line_index(text: pa.Array) -> pa.Array:
    """The learned index of each text's line boundaries."""
    sizes, segments, remainders = [], [], []
    for value in text.to_pylist():
        offsets = boundaries(value)
        fitted, left = fit_segments(offsets)
        sizes.append(len(offsets) - 1)
        segments.append(fitted)
        remainders.append(left)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(segments, pa.list_(_SEGMENT)), pa.array(remainders, pa.list_(pa.int8()))],
        names=["n_lines", "segments", "remainders"])


def boundary_offset(index: Column, rank: Column) -> Column:
    """Where line ``rank`` ends, in characters from the text's start; rank 0 is the start."""
    segment = F.element_at(F.filter(index["segments"], lambda s: s["first"] <= rank), -1)
    predicted = segment["offset"] + (segment["slope"] * (rank - segment["first"])).cast("long")
    return predicted + F.get(index["remainders"], rank.cast("int"))


def _drawn(key: Column, seed: int, i: int) -> Column:
    """The i-th number from 0 to 2**32 - 1 that a document's key and the seed give."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def move_middles(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Texts with their middle moved to the end, behind marks.

    ``docs`` has an integer ``doc_id`` and ``text``; a NULL text counts as empty,
    equal ids get equal draws, other columns are ignored.  Two line boundaries, drawn from ``doc_id``
    and ``seed``, bound the middle; any part may be empty.  Of the texts ``percent`` are
    rearranged, ``suffix_first_percent`` of these as form 'spm' (suffix, prefix,
    middle), the rest as 'psm'.  Others stay as they are (form 'plain'), as do empty texts
    and texts that hold a mark.  Returns doc_id, n_lines, form, prefix_chars and
    middle_chars (NULL if plain) and the ``output``, which ``restored`` turns back."""
    indexed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("index", line_index("text"))
    lines = F.col("index.n_lines")
    one, other = (_drawn(F.col("doc_id"), seed, i) % (lines + 1) for i in (0, 1))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (_drawn(F.col("doc_id"), seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_drawn(F.col("doc_id"), seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = indexed.select("doc_id", "text", lines.alias("n_lines"), form.alias("form"),
                         boundary_offset(F.col("index"), F.least(one, other)).alias("start"),
                         boundary_offset(F.col("index"), F.greatest(one, other)).alias("end"))
    text, start, end = F.col("text"), F.col("start").cast("int"), F.col("end").cast("int")
    prefix, middle = F.substring(text, F.lit(1), start), F.substring(text, start + 1, end - start)
    suffix = F.substring(text, end + 1, F.length(text))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).otherwise(text))
    moved = F.col("form") != "plain"
    return cut.select("doc_id", "n_lines", "form", F.when(moved, F.col("start")).alias("prefix_chars"),
                      F.when(moved, F.col("end") - F.col("start")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output of ``move_middles`` was made from.

    Parts hold no marks and marks cannot overlap, so each mark's first place is its own."""
    def between(first: str, second: str) -> Column:
        start = F.instr(output, F.lit(first)) + len(first)
        return F.substring(output, start, F.instr(output, F.lit(second)) - start)

    middle = F.substring(output, F.instr(output, F.lit(MIDDLE)) + len(MIDDLE), F.length(output))
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))
