"""Find personal data in whole texts: patterns first, then a conditional random field.

Four kinds follow fixed patterns (``PATTERNS``).  A linear-chain conditional
random field (CRF) over the shapes of words finds what the patterns miss, such
as access keys or numbers written in an unusual way.  It is trained on a small
labelled table, and decodes every word of a text with the Viterbi algorithm,
many word sequences at a time in numpy.  Spans of the patterns always stay; the CRF only
adds spans that overlap none of them."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aluguel.llm.chunks import map_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

# Each matches the same spans as the plain pattern in its comment, leftmost first,
# but in time that grows only with the length of the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")  # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")  # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of every pattern match, leftmost and non-overlapping within a kind.

    email; ip with parts of at most 255; card of 12 to 19 digits with a right check
    digit (Luhn); phone of 9 to 15 digits.  A match that fails its test is dropped."""
    out: list[Span] = []
    done = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            out.append((start, m.end(), "email"))
            done = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            out.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append((*m.span(), "card"))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            out.append((*m.span(), "phone"))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


# --- a text as one sequence of words, with its line ends as words of their own

_MARK = re.compile(r"[0-9@]")
# A word of up to 64 characters is whole; longer ones, such as JSON without spaces, are cut where punctuation begins or ends.
_WORD = re.compile(r"\n|(?<![^ \t-\r])[^ \t-\r]{1,64}+(?![^ \t-\r])|[\w-]+|[^\w \t-\r-]+")
_CORE = re.compile(r"[A-Za-z0-9@+].*[A-Za-z0-9]", re.S)
REACH = 2
PLAIN_SHARE = 16  # one in so many pieces of plain text is trained on
KEEP_CHARS = 2_000_000


class _Kinds(dict):
    """Code point -> 9 for a digit, a or A for a letter, or the character itself."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = kind = "9" if "0" <= c <= "9" else "a" if c.islower() else "A" if c.isupper() else c
        return kind


_KINDS = _Kinds()
_REPEATS = re.compile(r"(.)\1{2,}", re.S)


def _parts(word: str) -> tuple[list[str], list[str], list[str], list[str]]:
    """What a word tells the model: about itself, the next word, the one after that, and the word before."""
    kinds = word.translate(_KINDS)
    shape = _REPEATS.sub(r"\1\1", kinds)  # runs cut to two
    digits, letters = kinds.count("9"), sum(map(str.isalpha, kinds))
    own = ["bias", "s=" + shape, f"n={min(len(word), 63).bit_length()}", f"d={min(digits, 15)}",
           f"mix={bool(digits)}{bool(letters)}{min(len(word), 40) // 8}",
           f"hex={digits > 3 and letters > 3 and not re.search('[^0-9a-fA-F]', word.strip(chr(34)))}"]
    if digits >= 12:
        own.append(f"check={_luhn(_NOT_DIGIT.sub('', word))}")
    name = [word.lower()] if len(word) <= 12 else []
    return own, ["-1=" + shape, *("w-1=" + w for w in name)], ["w-2=" + w for w in name], ["+1=" + shape]


def features(words: list[str]) -> list[list[str]]:
    """What the model knows of each word: its shape, length, mix of letters and digits, and its neighbours."""
    parts = [_parts(w) for w in words]
    return [own + (parts[i - 1][1] if i else []) + (parts[i - 2][2] if i > 1 else []) + (parts[i + 1][3] if i + 1 < len(parts) else [])
            for i, (own, *_) in enumerate(parts)]


class Crf:
    """A linear-chain conditional random field; tag 0 means "no personal data"."""

    def __init__(self, tags: list[str]):
        self.tags, self.index = tags, {}
        self.emit, self.move = np.zeros((1, len(tags))), np.zeros((len(tags), len(tags)))
        self._names: set[str] = set()
        self._forget()

    def _forget(self) -> None:
        """Empty the table of words: what each adds to its own scores and to those of its neighbours."""
        self._seen: dict[str, int] = {}
        self._looks: dict[str, int] = {}
        self._seen_chars, self._scores, self._leads = 0, np.zeros((1, 4, len(self.tags))), np.zeros((1, 4))

    def _numbers(self, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The known features of all words: the number of the word, and that of the feature."""
        ids = [[self.index[f] for f in word if f in self.index] for word in words]
        return np.repeat(np.arange(len(ids)), [len(w) for w in ids]), np.array([k for word in ids for k in word], int)

    def _sums(self, n: int, word_of: np.ndarray, flat: np.ndarray) -> np.ndarray:
        """Tag scores of ``n`` words from their features."""
        return np.stack([np.bincount(word_of, self.emit[flat, k], n) for k in range(len(self.tags))], 1)

    def _rows(self, words: list[str]) -> np.ndarray:
        """Each word's row in the table of scores, between two empty rows before and one after.

        Words that look alike to the model share a row, so few distinct words need their features spelt out."""
        if self._seen_chars > KEEP_CHARS:
            self._forget()
        fresh = []
        for w in set(words).difference(self._seen):
            kinds = w.translate(_KINDS)
            alike = kinds.count("9") <= 3 and not (len(w) <= 12 and w.lower() in self._names)
            look = kinds if alike else " " + w  # no word has a space
            if look not in self._looks:
                self._looks[look] = len(self._looks) + 1
                fresh.append(w)
            self._seen[w] = self._looks[look]
            self._seen_chars += len(w)
        if fresh:
            sums = self._sums(4 * len(fresh), *self._numbers([part for w in fresh for part in _parts(w)])).reshape(len(fresh), 4, -1)
            if len(self._looks) >= len(self._scores):
                more = 2 * len(self._looks) + 1 - len(self._scores)
                self._scores = np.concatenate([self._scores, np.zeros((more, *self._scores.shape[1:]))])
                self._leads = np.concatenate([self._leads, np.zeros((more, 4))])
            new = slice(len(self._looks) + 1 - len(fresh), len(self._looks) + 1)
            self._scores[new] = sums
            self._leads[new] = (sums[:, :, 1:] - sums[:, :, :1]).max(2, initial=-np.inf)
        rows = np.zeros(len(words) + 3, int)
        rows[2:-1] = np.fromiter(map(self._seen.__getitem__, words), int, len(words))
        return rows

    def _scores_at(self, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Tag scores of the words at some places: their own, and what the words around them add."""
        table = self._scores
        return table[rows[places + 2], 0] + table[rows[places + 1], 1] + table[rows[places], 2] + table[rows[places + 3], 3]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Tag scores of every word of a text."""
        return self._scores_at(self._rows(words), np.arange(len(words)))

    def open_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places and tag scores of the words that may have a tag other than 0.

        For all others tag 0 wins whatever their neighbours' tags are, so the likeliest
        tags of the whole text are those of the open words, each run between words of tag 0.
        Most words are ruled out by the lead over tag 0 that they and their neighbours can add at most."""
        if len(self.tags) == 1:
            return np.empty(0, int), np.empty((0, 1))
        rows, move = self._rows(words), self.move
        most = np.maximum((move - move[:, :1]).max(0), 0) + np.maximum((move - move[:1]).max(1), 0)
        leads = self._leads[rows]
        lead = leads[2:-1, 0] + leads[1:-2, 1] + leads[:-3, 2] + leads[3:, 3]
        places = np.flatnonzero(lead + most[1:].max() >= -1e-6)  # the margin covers rounding
        scores = self._scores_at(rows, places)
        may = (scores[:, 1:] + most[1:] >= scores[:, :1]).any(1)
        return places[may], scores[may]

    def fit(self, rows: list[list[list[str]]], tags: list[list[int]], passes: int = 120, rate: float = 0.15, decay: float = 1e-4) -> Crf:
        """Maximize the log-likelihood of the tagged sequences by Adam on the full set."""
        if not rows:
            return self
        counts: dict[str, int] = defaultdict(int)
        for f in (f for row in rows for word in row for f in word):
            counts[f] += 1
        self.index = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n > 1))}
        self._names = {f[4:] for f in self.index if f.startswith(("w-1=", "w-2="))}
        k = len(self.tags)
        self.emit = np.zeros((len(self.index) + 1, k))
        longest = max(map(len, rows))
        truth = np.zeros((len(rows), longest), int)
        for i, t in enumerate(tags):
            truth[i, :len(t)] = t
        moments = [np.zeros((2, *w.shape)) for w in (self.emit, self.move)]
        live = np.arange(longest) < np.array([len(r) for r in rows])[:, None]
        word_of, flat = self._numbers([word for row in rows for word in row])
        for step in range(1, passes + 1):
            scores = np.zeros((*live.shape, k))
            scores[live] = self._sums(int(live.sum()), word_of, flat)
            ahead, back = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0]
            for t in range(1, longest):
                ahead[:, t] = np.where(live[:, t, None], scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + self.move, 1), ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                back[:, t] = np.where(live[:, t + 1, None], _log_sum(self.move + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2), 0)
            total = _log_sum(ahead[:, -1], 1)[:, None, None]
            gap = (np.eye(k)[truth] - np.exp(ahead + back - total))[live]
            emit = np.stack([np.bincount(flat, gap[word_of, j], len(self.emit)) for j in range(k)], 1)
            pair = ahead[:, :-1, :, None] + self.move + (scores + back)[:, 1:, None, :] - total[..., None]
            both = live[:, 1:]
            move = -np.exp(pair[both]).sum(0)
            np.add.at(move, (truth[:, :-1][both], truth[:, 1:][both]), 1)
            for w, g, m in zip((self.emit, self.move), (emit, move), moments):
                g = g / len(rows) - decay * w
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g * g - m[1])
                w += rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, rows: list[list[list[str]]]) -> list[np.ndarray]:
        """The likeliest tags of each sequence of words, given by their features."""
        return self.best_tags([self._sums(len(row), *self._numbers(row)) for row in rows])

    def best_tags(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest tags of each sequence of tag scores, sequences of like length together."""
        order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
        out: list[np.ndarray] = [np.empty(0, int)] * len(rows)
        while order:
            # The longest left, and as many others as keep the padded table small.
            group = order[-max(1, min(512, 100_000 // len(rows[order[-1]]))):]
            del order[-len(group):]
            lengths = np.array([len(rows[i]) for i in group])
            scores = np.zeros((len(group), lengths.max(), len(self.tags)))
            scores[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate([rows[i] for i in group])
            best, came = scores[:, 0], []
            for t in range(1, scores.shape[1]):
                through = best[:, :, None] + self.move
                live = (t < lengths)[:, None]
                came.append(np.where(live, through.argmax(1), np.arange(len(self.tags))))
                best = np.where(live, through.max(1) + scores[:, t], best)
            path = [best.argmax(1)]
            for step in reversed(came):
                path.append(step[np.arange(len(group)), path[-1]])
            tags = np.stack(path[::-1], 1)
            for i, row, n in zip(group, tags, lengths):
                out[i] = row[:n]
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(labelled: Iterable[tuple[str, list[Span]]]) -> Crf:
    """A model from texts and their personal-data spans (start, end, kind)."""
    labelled = list(labelled)
    model = Crf(["", *sorted({s[2] for _, spans in labelled for s in spans})])
    rows, tags = [], []
    for text, spans in labelled:
        spans = sorted(spans)
        starts = [s[0] for s in spans]
        words, found = list(_WORD.finditer(text)), []
        for w in words:
            i = bisect_left(starts, w.end()) - 1
            found.append(model.tags.index(spans[i][2]) if i >= 0 and spans[i][1] > w.start() else 0)
        # All words near a label, a digit or an @, and a share of the plain ones.
        marked = np.array([bool(tag or _MARK.search(w[0])) for w, tag in zip(words, found)], bool)
        near = np.convolve(marked, np.ones(2 * REACH + 1), "full")[REACH:REACH + len(words)] > 0.5 if words else marked
        edges = [0, *(np.flatnonzero(near[1:] != near[:-1]) + 1).tolist(), len(words)]
        for first, last in zip(edges, edges[1:]):
            for a in range(first, last, 48):
                b = min(a + 48, last)
                if near[a] or crc32(text[words[a].start():words[b - 1].end()].encode("utf-8", "replace")) % PLAIN_SHARE == 0:
                    left = max(0, a - 2)
                    rows.append(features([w[0] for w in words[left:b + 1]])[a - left:b - left])
                    tags.append(found[a:b])
    return model.fit(rows, tags)


def model_spans(texts: list[str], model: Crf, known: list[list[Span]]) -> list[list[Span]]:
    """Spans that the model adds to the known ones: neighbouring words of one tag make one span."""
    runs, rows = [], []
    for i, text in enumerate(texts):
        words = _WORD.findall(text)
        open_at, scores = model.open_words(words)
        cuts = np.flatnonzero(np.diff(open_at) > 1) + 1
        for at, row in zip(np.split(open_at, cuts), np.split(scores, cuts)) if len(open_at) else ():
            row[0] += model.move[0] if at[0] else 0
            row[-1] += model.move[:, 0] if at[-1] + 1 < len(words) else 0
            runs.append((i, at[0]))
            rows.append(row)
    out: list[list[Span]] = [[] for _ in texts]
    at, places = -1, []
    for (i, first), tags in zip(runs, model.best_tags(rows)):
        if not tags.any():
            continue
        if i != at:
            at, places = i, [m.span() for m in _WORD.finditer(texts[i])]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], tags, [0]])))
        for a, b in zip(edges, edges[1:]):
            if tags[a] and (core := _CORE.search(texts[i], places[first + a][0], places[first + b - 1][1])):
                out[i].append((*core.span(), model.tags[tags[a]]))
    for i, spans in enumerate(known):
        taken = sorted(spans)
        reach = np.maximum.accumulate([s[1] for s in taken]) if taken else []
        starts = [s[0] for s in taken]
        out[i] = [s for s in out[i] if not (j := bisect_left(starts, s[1])) or reach[j - 1] <= s[0]]
    return out


def find_personal_data(docs: DataFrame, model: Crf, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key`` and ``found``, all spans (start, end, kind, by_model) in
    code points, by start.  A NULL or empty text has none."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        base = [pattern_spans(t) for t in texts]
        added = model_spans(texts, model, base)
        order = {kind: i for i, kind in enumerate([*KINDS, *model.tags])}
        spans = [sorted([(*s, False) for s in b] + [(*s, True) for s in a], key=lambda s: (s[0], order[s[2]])) for b, a in zip(base, added)]
        found = pa.array([[dict(zip(("start", "end", "kind", "by_model"), s)) for s in row] for row in spans], pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("by_model", pa.bool_())])))
        return pa.record_batch([batch.column(0), found], names=[key, "found"])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), convert,
                       f"`{key}` {kind}, found array<struct<start: int, end: int, kind: string, by_model: boolean>>")
