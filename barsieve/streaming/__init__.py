"""Structured Streaming jobs that update tables incrementally as files arrive.

Every job takes `landing`, the folder where its input Parquet files arrive, and processes the files
added since its last run. With a trigger interval in `every`, such as "1 minute", it keeps running.
Without `landing`, it replays the stored input in arrival order for the initial backfill.
Checkpoints are stored in the `output` folder, next to their tables.
"""
