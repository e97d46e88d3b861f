"""Chat turns as one training text, with a loss mask and attachment references.

A turn's content is a list of typed parts: text, image, audio or document.  A
visitor flattens them in order: texts stay, attachments become placeholders, each
recorded with its reference and the number of tokens the model expands it to.

Turns are marked ``<|im_start|>role`` ... ``<|im_end|>``.  Marks can only come from
the template: a ``<``, any backslashes and a ``|`` in a text get one more backslash
in between, which reading back takes away.

A conversation is kept as one row per turn, in order, so its length has no limit;
its text is the rows' ``formatted`` joined without anything in between."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aluguel.llm.chunks import map_batches

PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|sep\|>\n(.*)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _joined_texts(parts: Iterable[dict]) -> Iterator[dict]:
    """The parts with neighbouring texts made one, so that no mark can form where two meet."""
    for is_text, run in groupby(parts, lambda part: part["kind"] == "text"):
        if is_text:
            yield {"kind": "text", "text": "".join(part["text"] or "" for part in run)}
        else:
            yield from run


class PartVisitor:
    """Flattens the parts of a turn: ``visit`` returns what stands for a part in the text.

    ``attachments`` lists (kind, uri, at, n_tokens) of every placeholder, ``at``
    being its code-point offset in the turn's content."""

    def __init__(self, image_patch: int = 28, audio_tokens_per_second: float = 12.5, tokens_per_page: int = 1024):
        self._patch, self._rate, self._page = image_patch, audio_tokens_per_second, tokens_per_page
        self.attachments: list[dict] = []
        self._length = 0

    def flatten(self, parts: list[dict]) -> str:
        out = []
        for part in _joined_texts(parts):
            out.append(self.visit(part))
            self._length += len(out[-1])
        return "".join(out)

    def visit(self, part: dict) -> str:
        visit = getattr(self, f"visit_{part['kind']}", None)
        if visit is None:
            raise ValueError(f"unknown content part: {part['kind']!r}")
        return visit(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        rows, columns = (ceil((part[side] or 0) / self._patch) for side in ("height", "width"))
        return self._placeholder(part, max(1, rows * columns))

    def visit_audio(self, part: dict) -> str:
        return self._placeholder(part, max(1, ceil((part["seconds"] or 0) * self._rate)))

    def visit_document(self, part: dict) -> str:
        return self._placeholder(part, max(1, part["pages"] or 1) * self._page)

    def _placeholder(self, part: dict, tokens: int) -> str:
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "at": self._length, "n_tokens": tokens})
        return f"<|{part['kind']}|>"


def text_parts(turns: DataFrame, text: str = "text") -> DataFrame:
    """Turns of plain text as turns of one text part, in the column ``parts``."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return turns.withColumn("parts", F.array(F.from_json(F.to_json(part), PART)))


def format_turns(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Formatted turns: ``conv_id``, ``turn``, ``role``, ``formatted``, ``loss_from`` and
    ``loss_to`` (code points of ``formatted`` under the loss mask; NULL unless the
    role is ``learn_from``) and ``attachments``.

    Takes ``conv_id``, ``turn``, ``role`` and ``parts``.  A NULL role counts as empty,
    NULL parts as none; repeated rows stay.  An unknown kind of part is an error."""
    attachment = pa.struct([("kind", pa.string()), ("uri", pa.string()), ("at", pa.int32()), ("n_tokens", pa.int64())])

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, first, last, attached = [], [], [], []
        for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            visitor = PartVisitor()
            content, head = visitor.flatten(parts or []), f"<|im_start|>{escape(role or '')}<|sep|>\n"
            texts.append(f"{head}{content}<|im_end|>\n")
            learn = role == learn_from
            first.append(len(head) if learn else None)
            last.append(len(head) + len(content) if learn else None)
            attached.append(visitor.attachments)
        return pa.record_batch([*batch.columns[:3], pa.array(texts), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                                pa.array(attached, pa.list_(attachment))],
                               names=["conv_id", "turn", "role", "formatted", "loss_from", "loss_to", "attachments"])

    return map_batches(turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts"), convert,
                       "conv_id long, turn long, role string, formatted string, loss_from int, loss_to int,"
                       " attachments array<struct<kind: string, uri: string, at: int, n_tokens: long>>")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn, as they were before."""
    found = _TURN.fullmatch(formatted)
    if not found:
        raise ValueError("not a formatted turn")
    return unescape(found[1]), unescape(found[2])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back: per conversation its turns and what is
    under the loss mask, as counts and SHA-256 digests.

    Turns stream through in order, so a conversation may be of any length."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, rows = None, None, []
        for batch in batches:
            for conv, text, first, last in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if state is None or conv != current:
                    if state:
                        rows.append(state)
                    current, state = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                state[1] += 1
                state[2].update(f"{role}\n{content}\n".encode())
                if first is not None:
                    learned = unescape(text[first:last])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(text)
            yield result(rows)
            rows = []
        yield result([state] if state else [])

    def result(rows: list[list]) -> pa.RecordBatch:
        columns = [[x.hexdigest() if i in (2, 4) else x for x in column] for i, column in enumerate(zip(*rows))] or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    ordered = (formatted.select("conv_id", "formatted", "loss_from", "loss_to", "turn").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "formatted"))
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
