"""Streaming jobs that incrementally update stored tables.

The jobs accept arbitrarily late data, so they cannot use watermarks, and Spark's state store would grow
without bound. State is kept in the stored table instead, which each micro-batch updates atomically.
"""
