"""Structured Streaming jobs over the review, edit and export feeds.

Every job reads a landing folder of Parquet files as a stream and processes
it with ``foreachBatch``.  Outputs are written per micro-batch into folders
keyed by the batch id, so a batch replayed after a restart overwrites its own
output instead of adding to it; together with the query checkpoint this gives
exactly-once results.  ``available_now`` runs process what has landed and
stop, which is how a bounded backlog is drained.
"""
