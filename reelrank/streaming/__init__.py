"""Structured Streaming jobs: ingest, keyed upkeep and request-log validation.

Every job reads an append-only folder of files as a stream, keeps its
progress in a checkpoint folder, and writes through exactly-once file sinks
or idempotent per-batch upserts, so a stop and restart from the checkpoint
neither loses nor repeats a row. Jobs that keep unbounded keyed state
(deduplication, per-key latest values) are best run with the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``), which the
session owner configures.
"""
