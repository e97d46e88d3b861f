"""SentencePiece ids of whole texts, and the text those ids decode to.

The model marks every space with ``▁``.  When no piece has the marker after
another character, pieces cannot cross from one marked word into the next: each
distinct marked word is segmented once and the ids are joined back by position."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from aluguel.llm.chunks import ChunkTable, map_batches

MARK = "▁"
KEEP_CHUNKS = 300_000
_CHUNK = re.compile(f"{MARK}+[^{MARK}]*")


class MarkedWords(ChunkTable):
    """marked word -> (its ids as little-endian int32 bytes, the text they decode to)."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError(f"{path}: pieces cross white space, so words cannot be encoded one by one")
        if self._model.encode("a b", out_type=str)[0][:1] != MARK:
            raise ValueError(f"{path}: texts are not marked at their start")
        super().__init__(self._segment, KEEP_CHUNKS)

    def _segment(self, words: list[str]) -> list[tuple[bytes, str]]:
        # The library puts a marker before what it is given, so the word's own first one goes.
        found = self._model.encode([w[1:] for w in words], num_threads=1)
        found = [ids or [self._model.piece_to_id(w)] for w, ids in zip(words, found)]
        return [(np.array(ids, "<i4").tobytes(), text) for ids, text in zip(found, self._model.decode(found, num_threads=1))]


@lru_cache(maxsize=2)
def _marked_words(path: str) -> MarkedWords:
    return MarkedWords(path)


def marked_words(text: str | None) -> list[str]:
    """The text's words, each with the markers before it; together they are the marked text."""
    return _CHUNK.findall(MARK + text.replace(" ", MARK)) if text else []


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "piece_ids", decoded: str = "decoded_text") -> DataFrame:
    """``docs`` with two more columns: the ids of the whole text, exactly as the
    library gives them, and the text that these ids decode to.

    A NULL or empty text has no ids and decodes to an empty text.  Columns of
    ``docs`` that already bear the new names are replaced."""
    docs = docs.drop(ids, decoded)
    at = docs.columns.index(text)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, table = [marked_words(t) for t in batch.column(at).to_pylist()], _marked_words(path)
        table.learn(words)
        rows, texts = [], []
        for row in words:
            found = list(map(table.__getitem__, row))
            rows.append(b"".join([f[0] for f in found]))
            texts.append(" ".join([f[1] for f in found]))
        ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
        flat = pa.array(np.frombuffer(b"".join(rows), "<i4"))
        return pa.record_batch([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(texts, pa.string())],
                               names=[*batch.schema.names, ids, decoded])

    schema = StructType([*docs.schema.fields, StructField(ids, ArrayType(IntegerType())), StructField(decoded, StringType())])
    return map_batches(docs, convert, schema)
