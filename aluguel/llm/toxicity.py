"""Toxic passages in whole texts, and how likely each text is toxic.

Words have log-odds learnt from labelled texts.  The odds of a word start from
those of its beginning, and these from a shorter beginning's (Dirichlet priors all the
way down), so unseen forms of a known stem count too.  One linear scan over a
text's word scores finds all maximal-scoring passages.  How high passages score in
clean texts by chance, the longer the text the higher, gives the scale on which a text's
passages are added up; the labelled texts then turn the sum into a probability."""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aluguel import session

# The scan runs in Python workers, which receive it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"\w{1,24}")  # longer runs are read in parts
STEMS = (3, 4, 5, 6)  # lengths of the word beginnings that have odds of their own
PRIOR_TEXTS = 10  # a beginning's odds weigh as much as this many texts with the longer form
DRIFT = 1.0  # taken from every word's log-odds, so that passages end where toxic words do
TEXTS_PER_LABEL = 10_000  # labelled texts to learn from, of each label at most
SEEN_IN = 3  # texts that must hold a word or beginning for it to have odds of its own


class Model(NamedTuple):
    """What ``learn`` finds out; ``odds`` has words (with a space after them) and beginnings."""

    odds: dict[str, float]
    decay: float  # passages by chance: words * exp(level - decay * score) score that high
    level: float
    offset: float  # probability: logistic(offset + slope * evidence)
    slope: float


def _forms(word: str) -> list[str]:
    """The word's beginnings, shortest first, then the word itself."""
    return [*[word[:k] for k in STEMS if k < len(word)], word + " "]


def passages(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring stretches of a series as (score, start, end), in linear time.

    No stretch can be widened or narrowed to a higher sum, and none overlap."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    done, held = [], []  # held: (total before, total after, start, end, nearest earlier one with a lower total before)
    for i in np.flatnonzero(scores > 0).tolist():
        low, high, start = float(total[i]), float(total[i + 1]), i
        while True:
            j = len(held) - 1
            while j >= 0 and held[j][0] >= low:
                j = held[j][4]
            if j < 0:
                done += held
                held = []
                break
            if held[j][1] >= high:
                break
            low, start = held[j][0], held[j][2]
            del held[j:]
        held.append((low, high, start, i + 1, j))
    return [(high - low, start, end) for low, high, start, end, _ in done + held]


def _beyond_chance(scores: list[float], words: int, decay: float, level: float) -> list[float]:
    """How far each passage exceeds what chance gives once in a text of that length, on a log scale."""
    return [decay * score - level - math.log(max(words, 1)) for score in scores]


def _evidence(beyond: list[float]) -> float:
    return math.log1p(sum(b for b in beyond if b > 0))


class _Counts:
    """Odds from how many toxic and clean texts hold each form of a word."""

    def __init__(self, forms: dict[str, tuple[float, float]], toxic: float, clean: float):
        self.forms, self.shares = forms, (toxic / (toxic + clean), clean / (toxic + clean))

    def odds(self, forms: list[str], own: tuple[float, float] = (0.0, 0.0)) -> float:
        """The last form's log-odds less the corpus's; ``own``: counts of the text at hand, to leave out.

        Both shares are carried along: that of clean texts may be too small to be told from 1 less the other."""
        toxic_share, clean_share = self.shares
        for form in forms:
            toxic, clean = self.forms.get(form, own)
            toxic, clean = toxic - own[0], clean - own[1]
            texts = toxic + clean + PRIOR_TEXTS
            toxic_share, clean_share = (toxic + PRIOR_TEXTS * toxic_share) / texts, (clean + PRIOR_TEXTS * clean_share) / texts
        return math.log(toxic_share / clean_share) - math.log(self.shares[0] / self.shares[1])


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {w.lower() for w in WORD.findall(text)}
            counts[toxic].update({form for word in words for form in _forms(word)})
        forms = list(counts[0].keys() | counts[1].keys())
        yield pa.record_batch([pa.array(forms, pa.string()), pa.array([counts[1][f] for f in forms], pa.int64()),
                               pa.array([counts[0][f] for f in forms], pa.int64())], names=["form", "toxic", "clean"])


def sample_labelled(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Up to TEXTS_PER_LABEL texts of either label, equal texts once, chosen by hash; and how many there are in all."""
    digests = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))  # texts stay where they are read
    marked = digests.join(labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    distinct = session.stage(marked.groupBy("digest")
                             .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")), "labelled")
    sizes = {r.toxic: r["count"] for r in distinct.groupBy("toxic").count().collect()}
    chosen = [distinct.filter(F.col("toxic") == t).orderBy("digest").limit(TEXTS_PER_LABEL) for t in (0, 1)]
    texts = docs.join(F.broadcast(chosen[0].union(chosen[1]).select("doc_id", "toxic")), "doc_id")  # at most 2 * TEXTS_PER_LABEL rows
    return session.stage(texts.select(F.coalesce("text", F.lit("")).alias("text"), "toxic"), "labelled-texts"), sizes


def learn(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Learns from the documents (doc_id, text) that have a label (doc_id, toxic: 0 or 1; others are ignored).

    Gives None without labelled texts of both kinds."""
    texts, sizes = sample_labelled(docs, labels)
    if len(sizes) < 2:
        return None
    weight = [sizes[t] / min(sizes[t], TEXTS_PER_LABEL) for t in (0, 1)]
    counted = (texts.mapInArrow(_count_forms, "form string, toxic long, clean long").groupBy("form")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter(F.col("toxic") + F.col("clean") >= SEEN_IN).toPandas())
    forms = dict(zip(counted["form"], zip(counted["toxic"] * weight[1], counted["clean"] * weight[0])))
    counts = _Counts(forms, sizes[1], sizes[0])

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The labelled texts' passages, each text scored as if it had not been learnt from."""
        for batch in batches:
            toxic, scores, sizes = batch.column("toxic").to_pylist(), [], []
            for text, label in zip(batch.column("text").to_pylist(), toxic):
                words = [w.lower() for w in WORD.findall(text)]
                own = (weight[1], 0.0) if label else (0.0, weight[0])
                odds = {w: counts.odds(_forms(w), own) - DRIFT for w in set(words)}
                scores.append([s for s, _, _ in passages(np.array([odds[w] for w in words]))])
                sizes.append(len(words))
            yield pa.record_batch([pa.array(toxic, pa.int32()), pa.array(sizes, pa.int64()), pa.array(scores, pa.list_(pa.float64()))],
                                  names=["toxic", "words", "scores"])

    seen = texts.mapInArrow(rescore, "toxic int, words long, scores array<double>").collect()
    by_chance = np.array([s for r in seen if not r.toxic for s in r.scores] or [0.0])
    high = float(np.median(by_chance))  # scores beyond it fall off exponentially
    decay = 1 / max(float(np.mean(by_chance[by_chance >= high] - high)), 0.05)
    words = max(sum(r.words for r in seen if not r.toxic), 1)
    level = decay * high + math.log(np.count_nonzero(by_chance >= high) / words)
    evidence = np.array([_evidence(_beyond_chance(r.scores, r.words, decay, level)) for r in seen])
    label = np.array([r.toxic for r in seen])
    offset, slope = _fit_logistic(evidence, label, np.where(label == 1, weight[1], weight[0]))
    return Model(_concise(counts), decay, level, offset, slope)


def _concise(counts: _Counts) -> dict[str, float]:
    """Each form's log-odds, without forms that hardly differ from the longest beginning that is kept."""
    odds: dict[str, float] = {"": 0.0}
    for form in sorted(counts.forms, key=lambda f: (f.endswith(" "), len(f))):
        word = form.rstrip(" ")
        own = counts.odds([*_forms(word)[:-1], form])
        if abs(own - _known(odds, word)) >= 0.1:
            odds[form] = own
    return odds


def _known(odds: dict[str, float], word: str) -> float:
    """The log-odds of the longest known form of a word."""
    for form in reversed(_forms(word)):
        if form in odds:
            return odds[form]
    return odds[""]


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a weighted logistic regression with a slight pull to zero."""
    at = np.zeros(2)
    design = np.stack([np.ones_like(x), x], 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 0.01 * at
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        at += np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(at[0]), float(at[1])


class _Scores(dict):
    """word -> score, filled as words appear; emptied when it has grown large."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self._odds = odds

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        score = self[word] = _known(self._odds, word.lower()) - DRIFT
        return score


def score_texts(docs: DataFrame, model: Model | None) -> DataFrame:
    """How likely each whole text is toxic, with its toxic passages.

    ``docs`` has ``doc_id`` and ``text``; a NULL text counts as empty and scores like a text
    without toxic passages, other columns are ignored.  Without a model every score is 0.
    ``passages`` lists start and end (code points, end exclusive) and the score beyond
    chance of every passage that chance would not give."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(model.odds)
        for batch in batches:
            scores, found = [], []
            for text in batch.column("text").to_pylist():
                words = WORD.findall(text)
                all_passages = passages(np.fromiter(map(known.__getitem__, words), float, len(words)))
                beyond = _beyond_chance([s for s, _, _ in all_passages], len(words), model.decay, model.level)
                toxic = [(b, i, j) for b, (_, i, j) in zip(beyond, all_passages) if b > 0]
                evidence = _evidence(beyond)
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, model.offset + model.slope * evidence)))))
                at = [m.span() for m in WORD.finditer(text)] if toxic else []
                found.append([{"start": at[i][0], "end": at[j - 1][1], "score": s} for s, i, j in toxic])
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(found, passage)],
                                  names=["doc_id", "score", "passages"])

    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, passages array<struct<start: bigint, end: bigint, score: double>>"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if model is None:
        return texts.selectExpr("doc_id", "0.0D AS score", "CAST(array() AS array<struct<start: bigint, end: bigint, score: double>>) AS passages")
    return texts.mapInArrow(scan, schema)
