"""Structured Streaming jobs built from the batch operators.

Each function takes a streaming DataFrame (from Kafka or a replayed table),
output locations and a checkpoint folder, starts the query and returns the
running ``StreamingQuery``. Sinks are exactly-once: file sinks through their
commit log, and ``foreachBatch`` writers by storing every batch in a place of its
own, so a batch replayed after a failure adds nothing. Empty batches write nothing.
"""
