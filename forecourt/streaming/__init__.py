"""Streaming jobs that update tables incrementally as source files arrive.

Corrections arrive months late and must still be applied, so these streams have no watermark. The `follow_*`
functions start a query on any stream of raw rows; the `stream_*` functions replay a source table through it.
"""
