"""From raw documents to token ids: five stages, each written as a table before the next reads it.

``STAGES`` lists the stages as (name, function).  A function takes the session,
the documents that the stage before kept, and the folder of the input tables.
All stages but the last return the columns of ``documents``.  Further columns pass
through unchanged, whatever their names; only ``piece_ids`` is replaced by the last stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aluguel import session
from aluguel.llm import line_dedup, quality_rules, sentence_pieces, shingle_join, source_mix
from aluguel.llm.chunks import tokenizer_file
from aluguel.llm.text import bring_back, set_aside, word_count

PART_WORDS = 20_000_000  # words of the mixture that one task writes, some 120 MB of text


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = session.configure(spark).read.parquet(f"{root}/labels.parquet")
    # Written once, so that no filter or join computes the measures again.
    measured = session.stage(quality_rules.measures(set_aside(docs, "doc_id", "lang", "text")), "measured")
    cutoffs = quality_rules.proven_cutoffs(measured, labels)
    return bring_back(quality_rules.judge(measured, cutoffs).filter("kept"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that another document holds first."""
    session.configure(spark)
    out = bring_back(line_dedup.drop_repeated_lines(set_aside(docs, "doc_id", "text")), docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    session.configure(spark)
    groups = shingle_join.similar_documents(docs)
    copies = session.stage(groups.filter("component_id <> doc_id").select("doc_id"), "copies")
    return bring_back(set_aside(docs, "doc_id").join(copies, "doc_id", "left_anti"), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources mixed to their target weights; a document taken twice has two rows."""
    session.configure(spark)
    per_doc, taken = source_mix.mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "size")
    words = per_doc.agg(F.sum(F.col("size") * F.col("times"))).first()[0] or 0
    parts = words // (source_mix.SHARDS * PART_WORDS) + 1
    return bring_back(source_mix.mixed_documents(set_aside(docs, "doc_id"), taken, parts=parts), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mixed documents with their SentencePiece ids."""
    session.configure(spark)
    coded = sentence_pieces.encode_texts(set_aside(docs.drop("piece_ids"), "text"), tokenizer_file("piece_bpe_32k.model"))
    return bring_back(coded, [*docs.drop("piece_ids").columns, "piece_ids"])


STAGES = [("quality rules", keep_good), ("line dedup", drop_repeated_lines), ("near copies", drop_near_copies),
          ("source mix", mix), ("sentence pieces", encode)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = session.configure(spark).read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = session.stage(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
