"""Structured Streaming jobs that keep the batch marts current as feed files and events arrive.

Each job reads a folder as a file stream with the feed's declared schema, keeps its progress (and any
per-key state) in a checkpoint so a stopped job resumes exactly where it left off, and writes its output
idempotently per micro-batch. Their final results equal the batch jobs over the same input."""
