"""Readers with declared schemas (tables, streams, HTML files, legacy snapshot files) and the writers."""
