"""Structured Streaming versions of the incremental jobs.

Each job reads a stream of files, keeps its progress and operator state in a
checkpoint folder, and writes every micro-batch to a folder named after the
batch id with ``overwrite``.  Spark may replay the last batch after a
restart; replaying rewrites the same folder with the same rows, so the
output is exactly-once.  ``read_*`` functions assemble the current result
from the batch folders.
"""
