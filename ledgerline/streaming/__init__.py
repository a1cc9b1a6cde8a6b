"""Structured Streaming jobs over arriving invoices and payments.

Each job reads its table as a file stream, removes exact repeats with
Spark's streaming de-duplication (no watermark: a repeat arriving any time
later is still dropped and late-keyed rows are never discarded), and
writes with exactly-once semantics: either the file sink's commit log or a
``foreachBatch`` writer that overwrites the partition of its own batch id,
so a batch re-run after a failure replaces, never duplicates, its output.
"""
