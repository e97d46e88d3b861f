"""Operators for preparing training text at scale: quality rules, personal data,
chat formatting, exact vector search, source mixing, token counting, token
files, SentencePiece ids, near-duplicate texts, repeated lines, phrases, toxic
passages and texts for filling in middles.

``queries`` holds one ready-made job per operator as ``(spark, tables_root)``;
every operator module has a general interface of its own."""
