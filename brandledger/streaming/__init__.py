"""Structured Streaming jobs that update results incrementally as files arrive.

Each call processes the files added since the last call with the same `output_dir` and returns the
current result. Late data is always accepted, so no watermark could evict entries from Spark's state
store. Unbounded state is therefore kept in stored tables. Each micro-batch writes only the keys it
changes and commits its batch ID with the rows, so a batch replayed after a restart is detected and
skipped. Rows are attributed using the catalog and settings of the run that ingests them; to apply
changes retroactively, reprocess into a new output directory.
"""
