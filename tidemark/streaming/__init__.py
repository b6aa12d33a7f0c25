"""Structured Streaming versions of the jobs.

Every query keeps its read positions and state in its own checkpoint folder.
Outputs are written per micro-batch under ``batch=<id>`` with overwrite, so a
batch replayed after a failure replaces its own output instead of adding to
it; documents carry deterministic ids for the same reason.
"""
