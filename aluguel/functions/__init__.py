"""Column-level readers: text.py (built-in expressions) and html.py (the HTML reader UDF)."""
