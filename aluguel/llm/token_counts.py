"""Exact token counts at every prefix of a text.

For each text the running sum of its chunks' token counts is kept: entry i is
the exact number of tokens of the prefix that ends with chunk i.  Length, cost
and truncation questions are then look-ups in that table; only a prefix that
ends inside a word needs that one piece of a word encoded."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aluguel.llm.chunks import ChunkTable, map_batches, space_chunks, word_encoder

KEEP_CHUNKS = 500_000


@lru_cache(maxsize=2)
def _counts(path: str) -> ChunkTable:
    encode = word_encoder(path)
    return ChunkTable(lambda chunks: [len(ids) for ids in encode(chunks)], KEEP_CHUNKS)


class PrefixCounts:
    """The prefix table of one text: ``ends[i]`` code points hold ``totals[i]`` tokens."""

    def __init__(self, text: str | None, path: str):
        self._text, self._chunks, self._table = text or "", space_chunks(text), _counts(path)
        self._table.learn([self._chunks])
        self.totals = np.cumsum([self._table[c] for c in self._chunks])

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum([len(c) + 1 for c in self._chunks]) - 1

    def tokens(self, length: int | None = None) -> int:
        """Tokens of the first ``length`` code points (all, by default)."""
        if length is None or length >= len(self._text):
            return int(self.totals[-1])
        ends = self.ends
        i = int(np.searchsorted(ends, length, "right"))  # chunks that end within the prefix
        before, start = (int(self.totals[i - 1]), int(ends[i - 1]) + 1) if i else (0, 0)
        part = self._text[start:length]
        if part:
            self._table.learn([[part]])
            before += self._table[part]
        return before

    def longest_within(self, budget: int) -> int:
        """Code points of the longest prefix of whole chunks with at most ``budget`` tokens."""
        i = int(np.searchsorted(self.totals, budget, "right"))
        return int(self.ends[i - 1]) if i else 0


def count_tokens(docs: DataFrame, path: str, budget: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: ``key``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more
    tokens than ``budget``) and ``fit_chars``, the code points of the longest
    prefix of whole words within the budget.

    A NULL text counts as an empty one (0 bytes, 0 tokens); repeated rows stay."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).to_pylist()
        chunked, table = [space_chunks(t) for t in texts], _counts(path)
        table.learn(chunked)
        total, fits = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for i, chunks in enumerate(chunked):
            total[i] = sum(map(table.__getitem__, chunks))
            fits[i] = len(texts[i] or "") if total[i] <= budget else -1
        for i in np.flatnonzero(fits < 0):
            fits[i] = PrefixCounts(texts[i], path).longest_within(budget)
        sizes = pa.array([len((t or "").encode()) for t in texts], pa.int64())
        return pa.record_batch([batch.column(0), sizes, pa.array(total), pa.array(total > budget), pa.array(fits)],
                               names=[key, "n_bytes", "n_tokens", "over_limit", "fit_chars"])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), convert,
                       f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")
