"""Structured Streaming jobs: continuous ingest of landed responses, stateful
upserts of the event and entity tables, daily statistics by watermark and
late-row detection.

Every job is a ``foreachBatch`` over a file or table stream.  Writes of a
micro-batch are keyed by its batch id or by table key, so a batch replayed
after a restart rewrites the same rows instead of adding copies.
"""
