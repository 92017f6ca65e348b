"""Structured Streaming jobs that keep stored tables up to date.

Each job returns a ``DataStreamWriter`` with its checkpoint location set, so the caller picks the
trigger and starts it. Writes are idempotent: a micro-batch replayed after a restart is a no-op if its
version is already committed. Late rows are never dropped unless the caller opts in.
"""
