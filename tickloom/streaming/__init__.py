"""Streaming jobs that keep tables up to date as deliveries arrive.

Late data is always accepted, even a restated bar from twenty years ago. A watermark could therefore
never evict state, so the jobs persist their state in tables, where it is compressed, pre-aggregated
before each shuffle and independent of executor memory. Applying a batch is idempotent, which gives
exactly-once results across restarts.
"""
