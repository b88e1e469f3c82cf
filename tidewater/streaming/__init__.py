"""Incremental zone maintenance with Structured Streaming.

Streams read landing tables as files arrive, process each file exactly once across
restarts (progress lives in the checkpoint), and run with ``availableNow`` so a
scheduled job processes everything new and then stops.
"""
