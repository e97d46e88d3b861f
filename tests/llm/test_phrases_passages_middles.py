"""Phrase mining, toxic passages and moved middles against plain Python.

All texts and labels here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from pyspark.sql import functions as F

from aluguel.llm import middle_fill, phrase_mining, toxicity

DOCS = "doc_id long, text string, lang string, score double, n long, form string, word string"
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    """Short texts with repeats, odd white space, marks, NULLs and a very long text; extra columns clash with results."""
    rnd = random.Random(11)
    words = ["New", "york", "city", "Ünal", "ünal", "a", "b\x1cc", "naïve", "<", "😀", "S>", "x"]
    texts = ["".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t", ", ", "\n", ".\r\n", "\x0b"]) for _ in range(rnd.randint(0, 40)))
             for _ in range(150)]
    texts += [None, "", "\n", "\n\n x", "no line end", "a <P> mark", "<", "one two " * 20_000, texts[3], texts[3]]
    rows = [(i, t, rnd.choice(["en", "und", None]), 0.5, 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], DOCS)


def phrases_by_hand(rows, longest, least, top):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        seen = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            seen.update(tuple(words[i:i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    out = []
    for lang, seen in counts.items():
        found = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        within = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= found[p[i:j]]}
        scored = []
        for p in found.keys() - within:
            score, _, left, right = min((1000 * found[p] * sizes[lang] // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, least, top", [(5, 3, 2_000), (3, 2, 7)])
def test_collocations(docs, longest, least, top):
    got = sorted(map(tuple, phrase_mining.collocations(docs, longest, least, top).collect()))
    assert got == phrases_by_hand([(r.lang, r.text) for r in docs.collect()], longest, least, top)
    assert len(got) > 10


def test_rows_do_not_multiply_with_frequent_words(spark, monkeypatch):
    """Ten times the frequent words and pairs make no more rows to add up or to send back to the blocks."""
    staged = {}

    def stage(df, name, made=None, keep=phrase_mining.session.stage):
        table = keep(df, name, made)
        staged.setdefault(name, []).append(table.count())
        return table

    monkeypatch.setattr(phrase_mining.session, "stage", stage)
    monkeypatch.setattr(phrase_mining, "BUCKETS", 1)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for words in (1_000, 10_000):
        staged.clear()
        text = " ".join(f"w{i}" for i in range(words))
        sizes, levels = phrase_mining.phrase_counts(spark.createDataFrame([("en", text)] * 2, "lang string, text string").coalesce(1), 2, 2)
        assert [level.count() for level in levels] == [words, words - 1] and sizes.first().n == 2 * words
        assert max(staged["words"] + staged["frequent-words"] + staged["pairs"] + staged["frequent-pairs"]) <= 2 * buckets + 1


def test_collocations_of_no_texts(docs):
    assert phrase_mining.collocations(docs.limit(0)).collect() == []


@pytest.mark.parametrize("tile", [2, 1_024])
def test_neighbour_counts_with_dense_and_sparse_tiles(monkeypatch, tile):
    monkeypatch.setattr(phrase_mining, "TILE", tile)
    rnd = np.random.default_rng(2)
    for size in (0, 1, 2, 500):
        ranks = np.minimum(rnd.geometric(0.3, size) - 1, 9).astype(np.int32)
        first, second, counts, numbers = phrase_mining.count_neighbours(ranks)
        pairs = [(a, b) if a and b else None for a, b in zip(ranks[:-1].tolist(), ranks[1:].tolist())]
        assert dict(zip(zip(first.tolist(), second.tolist()), counts.tolist())) == Counter(p for p in pairs if p)
        assert [(first[k - 1], second[k - 1]) if k else None for k in numbers.tolist()] == pairs


def stretches_by_hand(scores, start, end):
    """The best stretch, then those left and right of it."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(start, end) for j in range(i + 1, end + 1)), default=(0,))
    if best[0] <= 0:
        return []
    return [*stretches_by_hand(scores, start, best[2]), (best[0], best[2], best[3]), *stretches_by_hand(scores, best[3], end)]


def test_maximal_passages():
    rnd = random.Random(3)
    for _ in range(500):
        scores = [rnd.choice([-3.5, -2.25, -1.125, 1.0625, 2.5, 3.03125]) for _ in range(rnd.randint(0, 14))]
        got = sorted(toxicity.passages(np.array(scores)), key=lambda p: p[1])
        assert [round(p[0], 6) for p in got] == [round(p[0], 6) for p in stretches_by_hand(scores, 0, len(scores))]


def test_passages_in_linear_time():
    falling = np.tile([1.0, -1.5], 200_000)
    assert len(toxicity.passages(falling)) == 200_000
    assert toxicity.passages(-falling[::-1])[0][0] == pytest.approx(100_001)


def test_toxic_texts_are_found_and_clean_ones_left(spark):
    rnd = random.Random(4)

    def text(toxic):
        words = ["".join(rnd.choices("abcde", k=rnd.randint(1, 4))) for _ in range(rnd.randint(5, 200))]
        for _ in range(rnd.randint(1, 4) * toxic):
            words.insert(rnd.randrange(len(words)), "zorg" + rnd.choice(["", "en", "ish", "o", "ling"]))  # an invented insult
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, 7.0) for i, t, _ in rows] + [(900, None, 0.0), (901, "", 0.0), (902, "abc " * 50_000, 0.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 600] + [(900, None), (5_000, 1)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    scored = {r.doc_id: r for r in toxicity.score_texts(docs, model).collect()}
    assert len(scored) == 903 and all(0 <= r.score <= 1 for r in scored.values())
    unseen = [(scored[i].score >= 0.3, bool(x)) for i, _, x in rows if i >= 600]
    assert sum(a == b for a, b in unseen) >= 0.98 * len(unseen)
    assert scored[900].score == scored[901].score < 0.3 and scored[902].score < 0.3
    for i, t, toxic in rows[600:]:
        if toxic:
            assert any("zorg" in t[p.start:p.end] for p in scored[i].passages)


def test_toxicity_learns_from_many_texts_with_one_insult(spark):
    """So many that the clean share of the word, invented for the test, vanishes beside the toxic one."""
    toxic = (F.col("doc_id") % 2).cast("int")
    rows = spark.range(100_000).withColumnRenamed("id", "doc_id")
    docs = rows.select("doc_id", F.concat(F.when(toxic == 1, "zorgling ").otherwise("garden "), "doc_id").alias("text"))
    model = toxicity.learn(docs, rows.select("doc_id", toxic.alias("toxic")))
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs.filter("doc_id < 10"), model).collect()}
    assert all((score >= 0.3) == (doc_id % 2 == 1) for doc_id, score in scores.items()) and len(scores) == 10


def test_toxicity_without_labels(spark, docs):
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    assert toxicity.learn(docs, labels) is None
    assert {(r.score, len(r.passages)) for r in toxicity.score_texts(docs, None).collect()} == {(0.0, 0)}


def moved_by_hand(i, text, seed, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"{seed}:{i}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return i, len(lines), "plain", None, None, text
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < suffix_first else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return i, len(lines), "spm" if output[1] == "S" else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("seed, percent, suffix_first", [(7, 100, 50), (1, 60, 20)])
def test_moved_middles_and_back(docs, seed, percent, suffix_first):
    moved = middle_fill.move_middles(docs, seed, percent, suffix_first)
    rows = moved.withColumn("text", middle_fill.restored(moved["output"], moved["form"])).collect()
    texts = sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
    assert sorted((r.doc_id, r.text) for r in rows) == texts
    assert sorted(tuple(r)[:6] for r in rows) == sorted(moved_by_hand(i, t, seed, percent, suffix_first) for i, t in texts)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_learned_index_gives_every_boundary():
    rnd = random.Random(6)
    for steps in ([1], [40, 41, 42], [1, 2, 80, 3_000], [100_000]):
        offsets = [0]
        for _ in range(300):
            offsets.append(offsets[-1] + rnd.choice(steps))
        segments, remainders = middle_fill.fit_segments(offsets)
        assert max(map(abs, remainders)) <= middle_fill.MAX_ERROR
        for k, offset in enumerate(offsets):
            s = [s for s in segments if s["first"] <= k][-1]
            assert s["offset"] + int(s["slope"] * (k - s["first"])) + remainders[k] == offset
        if len(set(steps)) == 1 or max(steps) < 50:
            assert len(segments) == 1
