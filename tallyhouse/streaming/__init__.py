"""Structured Streaming versions of ingestion, loading and the running aggregates.

Each stream exposes a ``DataStreamWriter``. Start it with any trigger, or pass it to ``catch_up``.
"""
