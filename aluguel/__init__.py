"""Spark jobs that turn stored rental-listing search pages into typed, dated tables.

The package reads stored result pages (HTML), browser-captured card texts and
older daily extracts, and produces listings, rejects, page manifests, quality
reports and rent statistics as DataFrame plans.  Subpackages:

* ``functions``  Column -> Column parsers (money, areas, counts, titles, URLs)
  and the HTML visible-text reader used as one Arrow UDF.
* ``sources``    readers with declared schemas and the Parquet/CSV writers.
* ``operators``  DataFrame -> DataFrame steps (pages, cards, captures,
  monitoring, snapshot history).
* ``plans``      end-to-end batch jobs (extract, daily run, backfill, export).
* ``streaming``  Structured Streaming versions of the extract and reject counts.
* ``jobs``       one function per named job taking ``(spark, tables_root)``.
"""

__version__ = "0.1.0"
