"""Structured Streaming jobs over arriving session, order and feed files.

Streams read a landing folder of Parquet files in arrival (modification
time) order, a set number of files per micro-batch.  Progress lives in the
query's checkpoint, so a stopped job resumes where it left off.  Sinks are
idempotent per batch id: each batch writes its own ``batch=<id>`` folder
(overwritten if Spark replays the batch after a failure), which gives
exactly-once results on plain files.
"""
