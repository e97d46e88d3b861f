"""Phrases whose words come together more often than chance, per language.

A phrase of several words is a pair of overlapping shorter ones ("new york city"
is "new york" followed by "york city"), so one step finds phrases of every
length: count which ids stand side by side, keep the frequent pairs, and give
them ids for the next step.

Texts are cut into blocks of coded words.  Within a block ids are ranked by how
frequent they are in the whole corpus, and pairs of ranks are split into square tiles; a tile with many pairs is counted by direct addressing
(one ``bincount``), the others as sorted lists of coordinates.

Spark adds up the blocks' counts by buckets of keys.  A block sends each bucket one
row with all its keys packed together and gets one row back with those that are
frequent, so the rows do not multiply as more words become frequent.  There are
``BUCKETS`` buckets per shuffle partition, and a task holds one bucket at a time."""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aluguel import session

BLOCK_WORDS = 4_000_000  # words that a task codes before it writes them as a block
TILE = 1_024  # ids along each side of a tile
BUCKETS = 4  # per shuffle partition, so that tasks get like shares

# A row holds either a block's text as codes and its number of words, or the keys of one bucket that the block has: words of
# a language or pairs (a, b) of ids, each with its code and its count.  Rising numbers (idx, a) are kept as steps.
_CODED = "block long, lang string, bucket int, idx binary, n binary, words binary, a binary, b binary, codes binary, size long"
_FIELDS = [(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[kind])
           for name, kind in (field.split() for field in _CODED.split(", "))]

# Marks that end a piece of text become line ends and tabs become spaces; all are single bytes in UTF-8.
_CUTS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")

# The block functions run in Python workers, which receive them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Ids(dict):
    """word -> number in order of appearance, from 1."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) + 1
        return number


def _squeezed(data: bytes) -> bytes:
    return struct.pack("<Q", len(data)) + pa.compress(data, "zstd", asbytes=True)


def _restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], struct.unpack_from("<Q", data)[0], "zstd", asbytes=True)


def _pack(values: np.ndarray) -> bytes:
    """Numbers from 0 up as compressed bytes, those of like weight side by side."""
    values = np.ascontiguousarray(values, np.min_scalar_type(int(values.max(initial=0))))
    width = values.itemsize
    return bytes([width]) + _squeezed(values.view(np.uint8).reshape(-1, width).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(_restored(data[1:]), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"u{width}").ravel().astype(np.int64)


def _rows(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema(_FIELDS))


def _slices(bucket: np.ndarray, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with its places, taken from ``order``, which has them bucket by bucket."""
    if len(order):
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        for places in np.split(order, cuts):
            yield int(bucket[places[0]]), places


def _words_in_blocks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """(lang, text) -> per block and language one row with the coded text and one per bucket of its distinct words."""
    block = TaskContext.get().partitionId() << 32
    ids: dict[str, _Ids] = {}
    codes: dict[str, list[int]] = {}
    held = 0

    def written() -> Iterator[pa.RecordBatch]:
        nonlocal block, held
        for lang, table in ids.items():
            coded, words = np.array(codes[lang], np.int32), list(table)
            counts = np.bincount(coded, minlength=len(table) + 1)[1:]
            bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
            yield _rows([{"block": block, "lang": lang, "codes": _pack(coded), "size": int(counts.sum())}])
            yield _rows([{"block": block, "lang": lang, "bucket": b, "idx": _pack(np.diff(at + 1, prepend=0)), "n": _pack(counts[at]),
                          "words": _squeezed(b" ".join([words[i] for i in at.tolist()]))}
                         for b, at in _slices(bucket, np.argsort(bucket, kind="stable"))])
            block += 1
        ids.clear()
        codes.clear()
        held = 0

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            for piece in text.encode().lower().translate(_CUTS).split(b"\n"):  # bytes.lower() changes A-Z only
                words = piece.split()
                if not words:
                    continue
                if lang not in ids:
                    ids[lang], codes[lang] = _Ids(), []
                codes[lang].extend(map(ids[lang].__getitem__, words))
                codes[lang].append(0)
                held += len(words)
                if held >= BLOCK_WORDS:
                    yield from written()
    yield from written()


def count_neighbours(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts the pairs of ranks (from 1; 0 is a gap) that stand side by side.

    Returns the distinct pairs as two arrays, how often each occurs, and for every
    place its pair's number from 1, or 0 where a gap follows or precedes."""
    left, right = ranks[:-1].astype(np.int64) - 1, ranks[1:].astype(np.int64) - 1
    place = np.flatnonzero((left >= 0) & (right >= 0))
    left, right = left[place], right[place]
    numbers = np.zeros(max(len(ranks) - 1, 0), np.int32)
    across = int(ranks.max(initial=0)) // TILE + 1
    tile = (left // TILE) * across + right // TILE
    order = np.argsort(tile, kind="stable")
    tiles, starts, sizes = np.unique(tile[order], return_index=True, return_counts=True)
    pairs, counts, found = [], [], 0
    dense = sizes >= TILE * TILE // 16
    for t, start, size in zip(tiles[dense], starts[dense], sizes[dense]):
        at = order[start:start + size]
        cell = (left[at] % TILE) * TILE + right[at] % TILE
        count = np.bincount(cell, minlength=TILE * TILE)
        used = np.flatnonzero(count)
        number = np.zeros(TILE * TILE, np.int32)
        number[used] = np.arange(found + 1, found + 1 + len(used))
        numbers[place[at]] = number[cell]
        pairs.append(((t // across) * TILE + used // TILE, (t % across) * TILE + used % TILE))
        counts.append(count[used])
        found += len(used)
    rest = order[~np.repeat(dense, sizes)]
    width = across * TILE
    used, number, count = np.unique(left[rest] * width + right[rest], return_inverse=True, return_counts=True)
    numbers[place[rest]] = number + found + 1
    pairs.append((used // width, used % width))
    counts.append(count)
    first, second = (np.concatenate(side) for side in zip(*pairs))
    return first + 1, second + 1, np.concatenate(counts), numbers


def _pairs_in_blocks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Coded blocks with the ids of their frequent codes -> one row with the places' pair numbers and one per bucket of pairs."""
    for batch in batches:
        for row in range(batch.num_rows):
            block, codes, known = (batch.column(name)[row].as_py() for name in ("block", "codes", "known"))
            codes = _unpack(codes)
            totals, ids, idx = (np.concatenate([_unpack(part[name]) for part in known]) for name in ("totals", "ids", "idx"))
            order = np.lexsort((ids, -totals))
            rank = np.zeros(int(codes.max(initial=0)) + 1, np.int32)
            rank[idx[order]] = np.arange(1, len(ids) + 1)
            ranks = rank[codes]
            kept = ranks > 0
            kept[1:] |= kept[:-1]  # of several gaps in a row one is enough
            first, second, counts, numbers = count_neighbours(ranks[kept])
            a, b = ids[order][first - 1], ids[order][second - 1]
            bucket = (3 * a + b) % buckets
            order = np.lexsort((b, a, bucket))
            number = np.zeros(len(order) + 1, np.int32)
            number[order + 1] = np.arange(1, len(order) + 1)  # a bucket's pairs get successive numbers
            yield _rows([{"block": block, "codes": _pack(number[numbers])}])
            yield _rows([{"block": block, "bucket": k, "idx": _pack(np.diff(number[at + 1], prepend=0)), "n": _pack(counts[at]),
                          "a": _pack(np.diff(a[at], prepend=0)), "b": _pack(b[at])} for k, at in _slices(bucket, order)])


def _pair_numbers(rows: list[dict]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each row its pairs' numbers among all distinct pairs, and those pairs as two arrays."""
    parts = [(np.cumsum(_unpack(r["a"])), _unpack(r["b"])) for r in rows]
    a, b = (np.concatenate(side) for side in zip(*parts))
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return np.split(numbers, np.cumsum([len(x) for x, _ in parts])[:-1]), a[new], b[new]


def _word_numbers(rows: list[dict]) -> tuple[list[np.ndarray], list[str], list[str]]:
    """For each row its words' numbers among all distinct words of all languages, and those words' languages and texts."""
    table = _Ids()
    numbers = [np.array([table[r["lang"], word] for word in _restored(r["words"]).split(b" ")]) - 1 for r in rows]
    langs, words = zip(*table)
    return numbers, langs, [word.decode() for word in words]


def _frequent(coded: DataFrame, key: str, least: int, buckets: int) -> DataFrame:
    """The keys with at least ``least`` occurrences in all, each with an id.

    A bucket gives one row with its frequent keys (``found``), and one for each
    block that has some of them, with their codes there, ids and totals."""
    names = [field.split()[0] for field in key.split(", ")]

    def count(bucket: pa.Table) -> pa.Table:
        rows = bucket.to_pylist()
        numbers, *keys = (_word_numbers if "word" in names else _pair_numbers)(rows)
        totals = np.zeros(len(keys[0]), np.int64)
        for row, at in zip(rows, numbers):
            totals[at] += _unpack(row["n"])  # a block has each key once
        frequent = totals >= least
        ids = (np.cumsum(frequent) - 1) * buckets + rows[0]["bucket"]
        out = [{"found": [dict(zip(["id", "total", *names], values)) for values in
                          zip(*(np.asarray(column)[frequent].tolist() for column in (ids, totals, *keys)))]}]
        for row, at in zip(rows, numbers):
            idx, used = np.cumsum(_unpack(row["idx"])), frequent[at]
            if used.any():
                out.append({"block": row["block"], "idx": _pack(idx[used]), "ids": _pack(ids[at[used]]), "totals": _pack(totals[at[used]])})
        kinds = {"long": pa.int64(), "string": pa.string()}
        found = pa.struct([("id", pa.int64()), ("total", pa.int64()), *((name, kinds[kind]) for name, kind in map(str.split, key.split(", ")))])
        return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("idx", pa.binary()), ("ids", pa.binary()),
                                                    ("totals", pa.binary()), ("found", pa.list_(found))]))

    fields = ", ".join(":".join(field.split()) for field in f"id long, total long, {key}".split(", "))
    return coded.filter("bucket is not null").drop("codes").groupBy("bucket").applyInArrow(
        count, f"block long, idx binary, ids binary, totals binary, found array<struct<{fields}>>")


def _neighbours(coded: DataFrame, places: DataFrame, buckets: int) -> DataFrame:
    """The blocks' pairs of neighbouring frequent keys."""
    known = places.filter("block is not null").groupBy("block").agg(F.collect_list(F.struct("totals", "ids", "idx")).alias("known"))
    return coded.filter("bucket is null").select("block", "codes").join(known, "block").mapInArrow(
        lambda batches: _pairs_in_blocks(batches, buckets), _CODED)


def _longer(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent pairs as phrases: their text, and the counts of all their first and last parts."""
    first = shorter.select(F.col("id").alias("a"), "lang", F.col("phrase").alias("start"), "heads")
    second = shorter.select(F.col("id").alias("b"), F.substring_index("phrase", " ", -1).alias("last"), "tails")
    return pairs.join(first, "a").join(second, "b").select(
        "id", "lang", "total", "a", "b", F.concat_ws(" ", "start", "last").alias("phrase"),
        F.concat("heads", F.array("total")).alias("heads"), F.concat("tails", F.array("total")).alias("tails"))


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, list[DataFrame]]:
    """Counts the words and the frequent phrases of whole texts.

    ``docs`` has ``lang`` (NULL counts as 'und') and ``text`` (NULL counts as
    empty); other columns are ignored.  A-Z are lower-cased, ``.,;:!?`` and line ends cut
    a text into pieces, and a phrase lies within one piece.  Returns the number
    of words per language (``lang``, ``n``) and, for each length from 1 word to
    ``longest``, the phrases that occur at least ``least`` times: ``phrase``,
    ``total``, and how often their first and last 1, 2, ... words occur (``heads``, ``tails``)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    spark, made = docs.sparkSession, []
    buckets = BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    coded = session.stage(texts.mapInArrow(lambda batches: _words_in_blocks(batches, buckets), _CODED), "words", made)
    sizes = session.stage(coded.groupBy("lang").agg(F.sum("size").alias("n")), "language-sizes")
    places = session.stage(_frequent(coded, "lang string, word string", least, buckets), "frequent-words", made)
    counts = F.array("total")
    levels = [session.stage(places.selectExpr("inline(found)").select("id", "lang", "total", F.col("word").alias("phrase"), counts.alias("heads"),
                                                          counts.alias("tails")), "phrases")]
    while len(levels) < longest:
        read, made = made, []
        coded = session.stage(_neighbours(coded, places, buckets), "pairs", made)
        session.remove_staged(spark, read)
        session.release_shuffles(spark)
        places = session.stage(_frequent(coded, "a long, b long", least, buckets), "frequent-pairs", made)
        levels.append(session.stage(_longer(places.selectExpr("inline(found)"), levels[-1]), "phrases"))
    session.remove_staged(spark, made)
    return sizes, levels


def _weakest_cut() -> Column:
    """The cut with the lowest score floor(1000 * total * n / (first part's count * rest's count)), in exact decimals."""
    return F.array_min(F.expr("""transform(sequence(1, size(heads) - 1), k -> named_struct(
        'score', (cast(total as decimal(19, 0)) * cast(1000 * n as decimal(19, 0)))
                 div (cast(heads[k - 1] as decimal(19, 0)) * cast(tails[size(heads) - k - 1] as decimal(19, 0))),
        'k', k, 'l', heads[k - 1], 'r', tails[size(heads) - k - 1]))"""))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2_000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much more
    often they occur than their parts would meet by chance.

    A phrase is scored at its weakest cut in two.  It is left out where a longer
    phrase holds it at every occurrence.  Ties go by frequency, then by the
    phrase's bytes.  Texts and languages as in ``phrase_counts``; a language
    without frequent phrases has no row.  Returns lang, rank, phrase, a (its
    count), l and r (those of its parts), n (the language's words) and score."""
    sizes, levels = phrase_counts(docs, longest, least)
    found = None
    for i, level in enumerate(levels[1:], 1):
        if i + 1 < len(levels):
            within = levels[i + 1].select(F.explode(F.array("a", "b")).alias("id"), "total").distinct()
            level = level.join(within, ["id", "total"], "left_anti")
        level = level.select("lang", "phrase", "total", "heads", "tails")
        found = level if found is None else found.union(level)
    cut = found.join(sizes, "lang").withColumn("cut", _weakest_cut())
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("total"), "phrase")
    return (cut.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("total").alias("a"),
                    F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")))
