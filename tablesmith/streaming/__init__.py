"""Structured Streaming versions of the batch jobs.

Each stream passes its micro-batches to an idempotent batch job that writes a single commit. Spark replays the last
batch on restart, so each row is applied exactly once. State that stays small per key uses Spark's keyed state. State
that a hot key could make large is kept in the stored tables, where joins distribute the work.
"""
