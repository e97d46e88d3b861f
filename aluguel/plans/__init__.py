"""End-to-end batch jobs: the extract, the daily run and backfill, the capture extract, exports."""
