"""Structured Streaming jobs that keep stored tables current as messages arrive.

Each stream hands its micro-batches to ``foreachBatch``; the handler appends
new messages to the stored tables and recomputes only what the batch touches
from the stored state.  Handlers never add deltas blindly, so a micro-batch
replayed after a failure recomputes the same result: with the stream's
checkpoint this gives no loss and no double counting across restarts.  Only the
price buckets use a watermark: Spark's state keeps the buckets that ticks may still
correct, so no stored tick is read again.  All other streams take any late message.
"""
