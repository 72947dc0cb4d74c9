"""Streaming jobs that update tables incrementally as rows arrive.

Each job produces the same table as the batch query over all rows so far, regardless of arrival order, micro-batch
boundaries or restarts. Late data is never dropped, so no watermark could bound a state store. State is kept in Parquet
tables instead, where it can exceed executor capacity, and each micro-batch is aggregated before it is merged into them.
Only `offer_books`, whose state grows with the number of offers rather than the number of changes, uses the state store.
The job functions follow the same calling convention as those in `plans`.
"""
