"""Structured Streaming jobs.

These jobs use no watermarks, because late-arriving orders must never be dropped. State that never
expires is therefore kept in Parquet tables rather than in the state store: each micro-batch is
reduced first and then merged into its table with a tag, which makes replays idempotent.
"""
