"""Streaming jobs that update tables incrementally as export files arrive.

Late data is always accepted, so a watermark could never evict state. State is instead kept in the
output tables, and each micro-batch is merged into them exactly once.
"""
