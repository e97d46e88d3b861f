"""Continuous extract: stored result pages arrive as a stream, listings go out.

Pages may arrive in any order and days late; a page's range is only known
once its run's page 1 has arrived.  The plan:

    readStream result_pages (declared schema)
      -> complete the page key, attach the site profile (stream-static join)
      -> [narrow] read title and cards of each page (the Arrow UDF, once)
      -> keep valid cards, plus the page count of each page 1
      -> group by run and bucket: transformWithState
           state = the run's largest page count so far, and a list of the
                   valid cards of pages beyond it
           emit   cards whose page_no <= page count; append the rest to the list
      -> append to a Parquet table partitioned by website and day
         (file sink + checkpoint: exactly once across restarts)

A run's count is the largest count read from any of its page-1 fetches, so
it only grows: a card emitted once stays in range.  The list of waiting cards is only
appended to, and read again only when a larger count arrives.  Pages whose page 1 never
arrives are never emitted.  Every ``BUCKET_PAGES`` pages of a run have a bucket, so a very large
run keeps its cards in many small states and a common one in a single state; a page count goes
to the buckets of the pages it covers, and to no others."""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from aluguel import schemas
from aluguel.functions import text
from aluguel.operators import cards as card_ops
from aluguel.operators import pages as page_ops

RUN_KEY = schemas.RUN_KEY
# A changed number needs a new checkpoint.
BUCKET_PAGES = 50  # neighbouring pages of a run that share a state
BUCKETS = 256  # states of a run at most; beyond, buckets are used again from the first

OUTPUT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("card_pos", T.IntegerType()),
    T.StructField("website", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("search_url", T.StringType()), T.StructField("page_no", T.IntegerType()),
    *schemas.LISTING_FIELDS.fields,
])
_VALUE_COLUMNS = ["page_id", "card_pos", "page_no", *schemas.LISTING_COLUMNS]
_WAITING_SCHEMA = T.StructType([OUTPUT_SCHEMA[name] for name in _VALUE_COLUMNS])

# The state's processor runs in Python workers, which receive it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stream_rows(pages_stream: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per valid card, and for each page 1 with a readable count one row per
    bucket that has pages within the count; all keyed by run and bucket."""
    rows = page_ops.page_rows(page_ops.scan_pages(pages_stream), sites)
    page_count = text.page_count("first_page_count", "page_size")
    classified = rows.select(
        "page_id", *schemas.PAGE_KEY, "card_pos", *schemas.CARD_TEXT_FIELDS, *card_ops.listing_columns(),
        # page_rows repeats the count on every card of a page; one row is enough to announce it
        F.when(F.coalesce("card_pos", F.lit(1)) == 1, page_count).alias("page_count"))
    valid_card = F.col("card_pos").isNotNull() & card_ops.reject_reason().isNull() & (F.col("page_no") >= 1)

    def block(page: F.Column) -> F.Column:
        return F.floor((page - 1) / BUCKET_PAGES)

    last = F.least(block(F.col("page_count")), F.lit(BUCKETS - 1)).cast("int")
    covered = F.transform(F.sequence(F.lit(0), last), lambda b: F.struct(b.alias("bucket"), F.lit(False).alias("is_card")))
    card = F.array(F.struct((block(F.col("page_no")) % BUCKETS).cast("int").alias("bucket"), F.lit(True).alias("is_card")))
    nothing = F.slice(card, 1, 0)
    targets = F.concat(F.when(valid_card, card).otherwise(nothing), F.when(F.col("page_count") >= 1, covered).otherwise(nothing))
    return (classified.withColumn("target", F.explode(targets))
            .select(*RUN_KEY, "target.bucket", "target.is_card", "page_count", *_VALUE_COLUMNS))


class ReleaseInRange(StatefulProcessor):
    """Lets a run's cards through once its page count covers their page."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._count = handle.getValueState("page_count", "page_count long")
        self._waiting = handle.getListState("waiting", _WAITING_SCHEMA)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        website, snapshot_date, search_url, _ = key
        before = (self._count.get() or (0,))[0]
        count, cards = before, []
        for row in rows:
            if row.is_card:
                cards.append(tuple(row[name] for name in _VALUE_COLUMNS))
            else:
                count = max(count, row.page_count)
        page_no = _VALUE_COLUMNS.index("page_no")
        waiting = [c for c in cards if c[page_no] > count]
        ready = [c for c in cards if 1 <= c[page_no] <= count]
        if count > before:
            self._count.update((count,))
            earlier = [tuple(c) for c in self._waiting.get()]
            released = [c for c in earlier if c[page_no] <= count]
            if released:
                ready += released
                waiting = [c for c in earlier if c[page_no] > count] + waiting
                self._waiting.clear()
        if waiting:
            self._waiting.appendList(waiting)
        for card in ready:
            yield Row(**dict(zip(_VALUE_COLUMNS, card)), website=website, snapshot_date=snapshot_date, search_url=search_url)

    def close(self) -> None:
        pass


def extract_listings_stream(pages_stream: DataFrame, sites: DataFrame) -> DataFrame:
    """The streaming extract as a DataFrame of listings (append mode), exact for any arrival order.

    Every run keeps one number per bucket, and the cards that no page count covers yet."""
    return (stream_rows(pages_stream, sites).groupBy(*RUN_KEY, "bucket")
            .transformWithState(ReleaseInRange(), OUTPUT_SCHEMA, "Append", "None"))


def start(spark: SparkSession, pages_stream: DataFrame, sites: DataFrame, out_root: str,
          checkpoint: str, available_now: bool = True):
    """Start the streaming extract appending to ``out_root`` (partitioned by
    website and day) with its progress in ``checkpoint``; returns the query.

    A restart with the same checkpoint resumes after the last committed batch
    without losing or repeating rows."""
    writer = (extract_listings_stream(pages_stream, sites).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy("website", "snapshot_date"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_root)


def read_output(spark: SparkSession, out_root: str) -> DataFrame:
    """What the streaming extract has committed so far."""
    return (spark.read.schema(OUTPUT_SCHEMA).option("basePath", out_root).parquet(out_root)
                 .select(*[f.name for f in OUTPUT_SCHEMA.fields]))
