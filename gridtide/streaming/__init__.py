"""Streaming jobs that update tables incrementally as files land.

Rows may arrive weeks late and must still be included, so streaming state cannot be bounded by a watermark.
These streams are stateless: each micro-batch is merged into the affected partitions of a stored table.
Merge results are independent of row order and batch boundaries, and writes are idempotent, so a batch
replayed after a restart is applied only once.
"""
