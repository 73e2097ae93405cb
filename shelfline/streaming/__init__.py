"""Structured Streaming jobs: continuous CSV ingest, de-duplicated append, running weekly
totals (with and without a lateness watermark) and streamed upserts.

Every query writes through a checkpoint folder, so a stopped query restarts where it
left off.  The de-duplicated append keeps no state in the stream: each micro-batch is
compared with the partitions of the target it touches.  The running totals keep one
state row per (outlet, week) in Spark's state store; for large state configure
``spark.sql.streaming.stateStore.providerClass`` with the RocksDB provider.
"""
