"""Structured Streaming jobs: incremental loads and continuously kept aggregates.

Every sink here is written through `foreachBatch` into a folder per micro-batch
id, overwriting that folder: a batch replayed after a restart from the
checkpoint replaces its own earlier, possibly partial, output instead of adding
to it, which together with the checkpointed source offsets and state gives
exactly-once results.
"""
