"""Checkpointed Structured Streaming jobs.

Every stream writes through ``foreachBatch`` (or the file sink) with a
checkpoint, and each batch function is idempotent: a batch replayed after a
failure, or the same input read again after a restart, leaves the outputs
unchanged.
"""
