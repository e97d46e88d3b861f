"""Running counts of rejected captured cards as card captures stream in.

    readStream card_texts (declared schema)
      -> drop copies of card keys already seen (streaming deduplication state)
      -> classify, keep rejects
      -> count per (website, snapshot_date, reason)   [complete mode]
      -> foreachBatch: replace the counts table with the current totals

Copies are exact, so a copy arriving days later hits the deduplication state
and is not counted again: the state keeps every card key, which is exact for any
arrival order.  The counts table is small
(websites x days x reasons), so rewriting it per batch is cheap and makes each
batch's write idempotent on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aluguel import schemas
from aluguel.operators import cards as card_ops
from aluguel.operators import monitoring

CARD_KEY = schemas.CARD_KEY


def reject_counts_stream(cards_stream: DataFrame) -> DataFrame:
    """Running reject counts per website, day and reason (complete output mode)."""
    classified = card_ops.classify(cards_stream.dropDuplicates(CARD_KEY), CARD_KEY)
    return monitoring.reject_reason_counts(classified)


def write_totals(totals: DataFrame, out_path: str) -> None:
    """Replace the small table of totals, counted in as many tasks as there are, by one file.

    ``coalesce`` would have a single task count everything and hold memory for each part of the state."""
    totals.repartition(1).write.mode("overwrite").parquet(out_path)


def start(spark: SparkSession, cards_stream: DataFrame, out_path: str, checkpoint: str,
          available_now: bool = True):
    """Start the running counts, keeping the current totals at ``out_path``."""

    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        write_totals(batch, out_path)

    writer = (reject_counts_stream(cards_stream).writeStream
              .outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(replace_totals))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COUNTS_SCHEMA = "website string, snapshot_date date, reason string, cards bigint"


def read_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(out_path)
