"""Structured Streaming jobs that incrementally update stored tables.

Reports can arrive a full season late and must not be dropped, so a watermark could never evict state. To avoid
unbounded growth of Spark's state store, each job keeps its state in stored tables partitioned by season and bucket,
and merges each micro-batch into the affected buckets. The batch ID and query ID identify the delivery, so retrying
a batch after a failure is idempotent, and a stream that has lost its checkpoint fails instead of skipping batches.
"""
