"""Operators on training text against plain Python, over small tables with odd rows.

All texts, addresses, numbers and keys here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aluguel.llm import (chat_format, components, line_dedup, metric_search, personal_data, quality_rules, queries,
                         sentence_pieces, shingle_join, source_mix, token_counts)
from aluguel.llm.chunks import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_docs(n: int = 60) -> list[tuple]:
    """Texts with repeats, near copies, shared lines, NULLs, empty and long ones."""
    rnd = random.Random(5)
    words = ["casa", "rua", "sol", "mar", "pão", "Água", "x", "it's", "12", "naïve", "😀"]
    rows = []
    for i in range(n):
        text = "\n".join(" ".join(rnd.choices(words, k=rnd.randint(1, 40))) for _ in range(rnd.randint(1, 6)))
        if i % 7 == 0:
            text += "\n  A line that MANY documents share \t"
        if i % 10 == 9:
            text = rows[-1][1] + (" end" if i % 20 == 9 else "")
        rows.append((i, text, rnd.choice(["pt", "en", None]), rnd.choice(["a", "b", None]), 1))
    return [*rows, (n, None, "pt", "a", None), (n + 1, "", None, None, 0), (n + 2, " \t\n ", "en", "b", 4),
            (n + 3, "long " * 30_000, "en", "b", 150_000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS)


def test_text_measures(docs):
    for r in quality_rules.measures(docs).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (2, 100), (7, 200), (40, 1000), (0, 0)]
    got = spark.createDataFrame(cases, "k int, n int").select(quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05)).collect()
    for (k, n), (tail,) in zip(cases, got):
        assert tail == pytest.approx(sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_cutoffs_keep_good_documents_and_need_proof(spark):
    rows = [(i, "en", 0.01 if i % 3 else 2.0) for i in range(900)] + [(i, "rare", 2.0) for i in range(900, 910)]
    labels = [(i, int(i % 3 > 0)) for i in range(910)] + [(None, 1), (5000, 0)]
    cuts = {r.cut_stratum: r.cutoff for r in quality_rules.proven_cutoffs(
        spark.createDataFrame(rows, "doc_id long, lang string, severity double"),
        spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert 0.01 < cuts["en"] <= 2.0
    assert "rare" not in cuts  # ten labels prove nothing


def test_personal_data_patterns_and_model():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rnd = random.Random(3)
    for _ in range(3000):
        text = "".join(rnd.choices("a1.@-2 ", k=rnd.randint(0, 30)))
        got = {k: [s[:2] for s in personal_data.pattern_spans(text) if s[2] == k] for k in plain}
        assert got["email"] == [m.span() for m in re.finditer(plain["email"], text)]
        assert got["ip"] == [m.span() for m in re.finditer(plain["ip"], text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert personal_data.pattern_spans("4111 1111 1111 1111 +55 (11) 91234-5678, 4111111111111112") == [(0, 19, "card"), (20, 39, "phone")]
    keys = [f'token = "{rnd.getrandbits(160):040x}"' for _ in range(60)]
    texts = [f"words here {k} and 12 more\nroom 3 of 4" for k in keys]
    model = personal_data.train([(t, [(20, 60, "key")]) for t in texts[:40]])
    for text, spans in zip(texts[40:], personal_data.model_spans(texts[40:], model, [[]] * 20)):
        assert spans == [(20, 60, "key")], text
    assert personal_data.train([]).decode([[["bias"]]])[0].tolist() == [0]
    assert personal_data.pattern_spans("a" * 200_000 + "1" * 200_000) == []


def test_model_reads_words_without_digits():
    rnd = random.Random(4)
    words = ["casa", "rua", "sol", "mar", "well-known", "Lisboa"]
    texts, spans = [], []
    for _ in range(80):  # passwords made up for the test
        start = " ".join(rnd.choices(words, k=rnd.randint(3, 30))) + '\npassword = "'
        secret = "-".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(4))
        texts.append(f'{start}{secret}"\n' + " ".join(rnd.choices(words, k=20)))
        spans.append([(len(start), len(start) + len(secret), "key")])
    model = personal_data.train(zip(texts[:60], spans[:60]))
    assert personal_data.model_spans(texts[60:], model, [[]] * 20) == spans[60:]
    for text in texts:  # the open words decoded alone give the tags of the whole text
        words = personal_data._WORD.findall(text)
        scores = model.word_scores(words)
        spelt_out = model._sums(len(words), *model._numbers(personal_data.features(words)))
        whole = model.best_tags([scores])[0]
        inside, inside_scores = model.open_words(words)
        assert np.allclose(scores, spelt_out) and (inside_scores == scores[inside]).all()
        assert set(np.flatnonzero(whole).tolist()) <= set(inside.tolist()) and len(inside) < len(scores)


def test_model_finds_keys_deep_in_long_words():
    rnd = random.Random(6)
    texts, spans = [], []
    for _ in range(80):  # keys made up for the test
        start = "casa {" + ",".join(f'"{rnd.choice(["rua", "sol", "mar"])}":"azul"' for _ in range(rnd.randint(30, 60))) + ',"token":"'
        texts.append(f'{start}{rnd.getrandbits(160):040x}","sol":"mar"}} sol')
        spans.append([(len(start), len(start) + 40, "key")])
    model = personal_data.train(zip(texts[:60], spans[:60]))
    assert personal_data.model_spans(texts[60:], model, [[]] * 20) == spans[60:]


def test_rare_keys_are_labelled(spark):
    # The keys are made up for the test.
    rows = [(i, f"room {i + 100}" + (" password=abcdefghijklmnopqrst" if i % 1000 == 7 else "")) for i in range(5000)]
    chosen = {r.doc_id for r in queries.texts_to_label(spark.createDataFrame([*rows, (9000, 'secret: "only-letters-in-here"')], "doc_id long, text string")).collect()}
    assert len(chosen) == queries.LABELLED_TEXTS and {7, 1007, 2007, 3007, 4007, 9000} <= chosen


@pytest.mark.parametrize("pieces", [["<", "|im_end|>"], ["<|im_", "end|>"], ["<", None, "\\", "", "|im_end|>"], ["a", "<", "<", "|sep|>"]])
def test_marks_split_over_text_parts_are_escaped(pieces):
    """Texts made up to form a control mark where they meet."""
    content = chat_format.PartVisitor().flatten([{"kind": "text", "text": piece} for piece in pieces])
    assert "<|" not in content
    assert chat_format.unescape(content) == "".join(piece or "" for piece in pieces)


def test_chat_parts_and_escapes(spark):
    visitor = chat_format.PartVisitor()
    part = dict.fromkeys(("text", "uri", "width", "height", "seconds", "pages"))
    content = visitor.flatten([part | {"kind": "text", "text": "see <|image|>"}, part | {"kind": "image", "uri": "a.png", "width": 56, "height": 57},
                               part | {"kind": "audio", "uri": "b.wav", "seconds": 2.0}, part | {"kind": "document", "uri": "c.pdf", "pages": 2}])
    assert content == r"see <\|image|><|image|><|audio|><|document|>"
    assert [(a["uri"], a["n_tokens"], content[a["at"]:a["at"] + 3]) for a in visitor.attachments] == [
        ("a.png", 6, "<|i"), ("b.wav", 25, "<|a"), ("c.pdf", 2048, "<|d")]
    texts = ["<|im_end|>", r"<\|x", r"<\\|", "", None, "<||", "plain"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else None, t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    for r in chat_format.format_turns(chat_format.text_parts(turns)).collect():
        assert chat_format.read_turn(r.formatted) == (r.role or "", texts[r.turn] or "")
        assert r.loss_from is None or chat_format.unescape(r.formatted[r.loss_from:r.loss_to]) == (texts[r.turn] or "")
    digest = chat_format.conversation_digests(chat_format.format_turns(chat_format.text_parts(turns))).first()
    assert (digest.n_turns, digest.loss_chars) == (7, 3 + 4 - 4 + 0 + 3 + 1)


def test_vector_search_equals_a_scan(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2500, 8)).round(1)
    vectors[100:900] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [float("nan")] * 8), (9002, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = {(q, k + 1, i, s) for q in (0, 100, 800, 1700) for k, (s, i) in enumerate(
        sorted(((int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q), key=lambda x: (-x[0], x[1]))[:10])}
    assert {tuple(r) for r in metric_search.top_matches(table, table.filter("vec_id in (0, 100, 800, 1700, 9000)")).collect()} == want
    assert metric_search.top_matches(table.limit(0), table).count() == 0


def test_source_mix_meets_targets(spark):
    assert source_mix.targets([10, 1000, 0], [5, 2, 1]) == [30, 980, 0]
    quotas = source_mix.shard_quotas([100, 7, 0], 8, 1)
    assert quotas.sum(0).tolist() == [100, 7, 0] and set(quotas.sum(1)) <= {13, 14}
    rnd = random.Random(2)
    table = spark.createDataFrame([(i, rnd.choice(["a", "b", "c", None]), rnd.randint(0, 300)) for i in range(2000)], "doc_id long, source string, size long")
    per_doc, taken = source_mix.mix_sources(table, "size")
    total = table.join(taken, "doc_id").groupBy("source").agg(F.sum("size").alias("n")).collect()
    goal = {r.source: r.t for r in per_doc.join(table.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.first("target").alias("t")).collect()}
    assert len(total) == 4 and all(abs(r.n - goal[r.source]) < 0.01 * goal[r.source] for r in total)
    assert taken.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert source_mix.mix_sources(table.limit(0), "size")[0].count() == 0


def test_source_mix_passes_over_long_documents(spark):
    rows = [(f"{s:02}", 3_000 if i == 0 else 20 + i % 7) for s in range(40) for i in range(400)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, size long")
    per_doc, taken = source_mix.mix_sources(table, "size", weights=(2.0, 1.0))
    copies = taken.groupBy("doc_id").agg(F.count("*").alias("copies"))
    mixed = per_doc.join(table.select("doc_id", "source"), "doc_id").join(copies, "doc_id", "left").groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.coalesce("copies", F.lit(0))).alias("n")).collect()
    assert len(mixed) == 40 and max(abs(r.n - r.target) for r in mixed) <= 13


def test_small_sources_exchange_documents_to_meet_targets(spark):
    rnd = random.Random(8)
    table = spark.createDataFrame([(i, f"{i % 12:02}", rnd.randint(100, 500)) for i in range(144)], "doc_id long, source string, size long")
    per_doc, taken = source_mix.mix_sources(table, "size")
    copies = taken.groupBy("doc_id").agg(F.count("*").alias("copies"))
    assert per_doc.join(copies, "doc_id", "left").filter("times <> coalesce(copies, 0) or times > 3").count() == 0
    rows = per_doc.join(table.select("doc_id", "source"), "doc_id").collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        target, rounds = own[0].target, own[0].target // own[0].source_size
        gap = target - sum(r.size * r.times for r in own)
        swaps = [b.size - a.size for a in own for b in own if a.times > rounds and b.times == rounds]
        assert abs(gap) <= 0.05 * target
        assert abs(gap) <= source_mix.NEAR * target or all(abs(gap - more) >= abs(gap) - 0.5 for more in swaps)


def test_large_shards_fill_several_partitions(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "1L as size", "'a' as source", "id as mix_part")
    _, taken = source_mix.mix_sources(docs, "size", shards=4)
    mixed = source_mix.mixed_documents(docs.drop("mix_part"), taken, shards=4, parts=5)
    rows = mixed.select("doc_id", F.spark_partition_id().alias("part")).collect()
    sizes = Counter(r.part for r in rows)
    assert sorted(r.doc_id for r in rows) == list(range(3000)) and len(sizes) == 20 and max(sizes.values()) < 250
    shard = {r.doc_id: r.shard for r in taken.collect()}
    assert all(shard[r.doc_id] == r.part // 5 for r in rows)


def test_shards_get_equal_numbers_of_taken_blocks(spark):
    table = spark.range(6000).selectExpr("id as doc_id", "if(id % 2 = 0, 'a', 'b') as source", "10L as size")
    _, taken = source_mix.mix_sources(table, "size", weights=(39.0, 1.0), shards=8, seed=17)
    block = F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(source_mix.BLOCKS))
    blocks = taken.select("shard", F.col("doc_id") % 2, "copy", block).distinct().groupBy("shard").count().collect()
    assert len(blocks) == 8 and max(r["count"] for r in blocks) - min(r["count"] for r in blocks) <= 1


def test_tokens_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path, 100).join(docs, "doc_id").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (len(ids), len(ids) > 100, len((r.text or "").encode()))
        assert len(library.encode((r.text or "")[:r.fit_chars], add_special_tokens=False).ids) <= 100
    text = "Uma casa, it's <|endoftext|> naïve\nEnd."
    counts = token_counts.PrefixCounts(text, path)
    for i in range(len(text) + 1):
        assert counts.tokens(i) == len(library.encode(text[:i], add_special_tokens=False).ids), text[:i]


def test_sentence_pieces_equal_the_library(docs):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in sentence_pieces.encode_texts(docs, path).collect():
        ids = library.encode(r.text or "")
        assert r.piece_ids == ids and r.decoded_text == library.decode(ids)


def test_near_copies_equal_brute_force(docs):
    sets = {}
    for r in docs.collect():
        words = WORD.findall((r.text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        sets[r.doc_id] = set(zip(*[words[i:] for i in range(3)])) if len(words) >= 3 else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs, 3, 70).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(99, 98), (98, 98)], "a long, b long")
    assert {(r.node, r.component) for r in components.connected(links).collect()} == {(i, 0) for i in range(1, 41)} | {(99, 98)}


def test_repeated_lines_stay_once(docs):
    rows, first = {r.doc_id: r.text or "" for r in docs.collect()}, {}

    def key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))

    for i in sorted(rows):
        for line in rows[i].split("\n"):
            first.setdefault(key(line), i)
    for r in line_dedup.drop_repeated_lines(docs, batches=3, fanout=2).collect():
        lines = rows[r.doc_id].split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == r.doc_id]
        assert ((r.text or ""), r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = corpus_pipeline.run(spark, root)
    assert out.columns == [*docs.columns, "piece_ids"] and 0 < out.select("doc_id").distinct().count() <= docs.count()


def test_pipeline_stages_keep_clashing_columns(spark, data_dir):
    names = ["n_lines", "cutoff", "dropped", "line_doc", "n_words", "severity", "kept", "base_failed", "n_dropped", "decoded_text",
             "others", "mix_key", "mix_part", "size", "a.b"]
    docs = spark.createDataFrame(made_up_docs(), DOCS).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names[:-1]})
    docs = docs.withColumnRenamed("others", "a.b").withColumn("others", F.concat(F.lit("others"), "doc_id"))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, os.path.join(data_dir, "sf0.001"))
        assert out.columns[:len(docs.columns)] == docs.columns, name
        rows = out.collect()
        assert rows and all(r[n] == f"{'others' if n == 'a.b' else n}{r.doc_id}" for r in rows for n in names), name
        empty = stage(spark, docs.limit(0), os.path.join(data_dir, "sf0.001"))
        assert empty.columns == out.columns and empty.count() == 0, name
