"""Tokenize each distinct chunk of text once.

A tokenizer whose tokens never span certain places in a text (white space, or
the marker that stands for a space) gives a text the tokens of its chunks, one
after the other.  A task therefore keeps a table of the chunks it has seen with
their ids, and looks texts up chunk by chunk."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class ChunkTable(dict):
    """chunk -> value, filled by ``encode_new`` for chunks not seen before.

    Past ``keep`` entries the longer half goes: long chunks rarely come again,
    and a chunk that does is simply encoded once more."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable], keep: int):
        super().__init__()
        self._encode_new, self._keep = encode_new, keep

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Make sure that every chunk of the given texts is in the table."""
        new = [c for c in set().union(*texts) if c not in self]
        if self and len(self) + len(new) > self._keep:
            lengths = sorted(map(len, self))
            longest = lengths[len(lengths) // 2]
            for chunk in [c for c in self if len(c) >= longest]:
                del self[chunk]
            new = [c for c in set().union(*texts) if c not in self]
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            self.update(zip(part, self._encode_new(part)))

    def look_up(self, chunks: list[str]) -> list:
        """The values of the given distinct chunks."""
        found = [*map(self.get, chunks)]
        new = [i for i, value in enumerate(found) if value is None]
        self.learn([[chunks[i] for i in new]])
        for i in new:
            found[i] = self[chunks[i]]
        return found


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Ids of each given chunk by the ``tokenizers`` library, without added special tokens.

    One call encodes many chunks.  Words of letters only are joined by spaces and told
    apart by the tokens that end a word.  Others are joined by a special token: the
    library cuts texts at special tokens before anything else, so each chunk is read alone."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [(i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items()
               if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)]

    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_word = np.zeros(max(tokenizer.get_vocab().values(), default=0) + 1, bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def alone(chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def encode_words(words: list[str]) -> list[list[int]]:
        out: list[list[int]] = []
        for i in range(0, len(words), 256):
            part = words[i:i + 256]
            ids = tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids
            ends = (np.flatnonzero(ends_word[np.array(ids, np.int64)]) + 1).tolist()
            # Every word has an end, so as many ends as words means one each.
            out += [ids[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(part) else encode_any(part)
        return out

    def encode_any(chunks: list[str]) -> list[list[int]]:
        if not special:
            return alone(chunks)
        (cut, text), out = special[0], []
        for i in range(0, len(chunks), 256):
            part = chunks[i:i + 256]
            ids, found, one = tokenizer.encode_batch_fast([text.join(part)], add_special_tokens=False)[0].ids, [], []
            for k in ids:
                if k == cut:
                    found.append(one)
                    one = []
                else:
                    one.append(k)
            found.append(one)
            # a chunk that holds the special string itself gives more pieces than chunks
            out += found if len(found) == len(part) else alone(part)
        return out

    def encode(chunks: list[str]) -> list[list[int]]:
        if not suffix:
            return encode_any(chunks)
        plain = [c.isalpha() for c in chunks]
        words = iter(encode_words([c for c, p in zip(chunks, plain) if p]))
        others = iter(encode_any([c for c, p in zip(chunks, plain) if not p]))
        return [next(words if p else others) for p in plain]

    return encode


def space_chunks(text: str | None) -> list[str]:
    """Pieces of a text between spaces and line ends, which no token of a word tokenizer spans."""
    return (text or "").replace("\n", " ").split(" ")


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply a function of one Arrow batch to every batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(convert, batches)

    return df.mapInArrow(run, schema)
