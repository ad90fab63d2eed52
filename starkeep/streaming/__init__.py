"""Structured Streaming building blocks.

- ``orders``: the order feed as a stream: line/header pairs joined in the JVM, and per-order state
  that emits line versions with running-count deltas
- ``sinks``: exactly-once ``foreachBatch`` sinks (upserts, snapshots, extract merges)
"""
