"""Ready-made jobs, one per operator, with production parameters.

Each takes a session and the folder that holds the tables as ``<name>.parquet``,
and works on the whole table it names."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aluguel import session
from aluguel.llm import (line_dedup, metric_search, middle_fill, phrase_mining, quality_rules, sentence_pieces, shingle_join,
                         source_mix, token_counts, toxicity)
from aluguel.llm import personal_data as pii
from aluguel.llm.chunks import tokenizer_file
from aluguel.llm.text import word_count


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return session.configure(spark).read.parquet(f"{root}/{name}.parquet")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    measured = quality_rules.measures(table(spark, root, "documents").select("doc_id", "lang", "text")).drop("text")
    measured = session.stage(measured, "measures")
    cutoffs = quality_rules.proven_cutoffs(measured, table(spark, root, "labels"))
    return quality_rules.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "severity")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mixture of the sources takes, and the shards that get them."""
    docs = table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    per_doc, taken = source_mix.mix_sources(docs, "size")
    copies = taken.groupBy("doc_id").agg(F.count("*").alias("copies"), F.sort_array(F.collect_list("shard")).alias("shards"))
    return per_doc.join(copies, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"), "shards")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds 2,048 tokens."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    coded = sentence_pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def line_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document's lines before and after dropping those that an earlier document holds."""
    docs = line_dedup.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that share at least 85 % of their four-word shingles."""
    return shingle_join.similar_documents(table(spark, root, "documents"), words=4, percent=85)


# How access keys are written in configuration lines: the value given to a name such as token or secret.
KEY_LINE = r'(?i)\b(?:token|secret|password|api[_-]?key)\s*[=:]\s*"?([A-Za-z0-9_\-]{16,})'
LABELLED_TEXTS = 400


def texts_to_label(docs: DataFrame) -> DataFrame:
    """Ids of ``LABELLED_TEXTS`` documents, chosen by hash: up to half from those
    with a key in a configuration line, however rare, the others from all that hold digits."""
    turn = F.xxhash64("doc_id")
    keyed = docs.filter(F.col("text").rlike(KEY_LINE)).select("doc_id").orderBy(turn, "doc_id").limit(LABELLED_TEXTS // 2)
    others = docs.filter(F.col("text").rlike("[0-9]{3}")).select("doc_id").orderBy(turn, "doc_id").limit(LABELLED_TEXTS)
    both = keyed.withColumn("half", F.lit(0)).union(others.withColumn("half", F.lit(1)))
    return both.groupBy("doc_id").agg(F.min("half").alias("half")).orderBy("half", turn, "doc_id").limit(LABELLED_TEXTS).select("doc_id")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, by patterns and by a model of word shapes.

    The labelled table has the documents of ``texts_to_label``, with the patterns'
    matches and keys in configuration lines as labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    chosen = docs.join(F.broadcast(texts_to_label(docs)), "doc_id", "left_semi").collect()  # only the chosen texts leave their tasks
    labelled = [(r.text, pii.pattern_spans(r.text) + [(*m.span(1), "key") for m in re.finditer(KEY_LINE, r.text)]) for r in chosen]
    found = pii.find_personal_data(docs, pii.train(labelled)).withColumn("base", F.filter("found", lambda s: ~s["by_model"]))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[(F.size("base") - F.size(F.array_remove("base.kind", kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector, the ten others with the greatest inner product."""
    vectors = table(spark, root, "embeddings")
    return metric_search.top_matches(vectors, vectors.filter("vec_id % 100 = 0"))


def phrase_report(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that stand out most over their parts."""
    return phrase_mining.collocations(table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic; every fourth labelled document is held out from learning."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.learn(docs, table(spark, root, "labels").filter(~held_out))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"))


def middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document with its middle moved to the end, and of the text rebuilt from that."""
    moved = middle_fill.move_middles(table(spark, root, "documents"))
    return moved.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(middle_fill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
