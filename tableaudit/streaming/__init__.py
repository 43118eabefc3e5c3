"""The checks as Structured Streaming queries.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off: appended rows go through the file sink, whose
commit log makes each micro-batch land exactly once; running counts are
streaming aggregations whose state lives in the checkpoint; the current
state table takes each batch as a new part named by a manifest, so a
replayed batch changes nothing and a stop never leaves it half written.
"""

from tableaudit.streaming.checks import (
    compact_current_state,
    current_state_table,
    daily_violation_counts,
    ingest_workbooks,
    missing_value_check,
    read_counts,
    read_current_state,
    unmatched_key_stream,
)

__all__ = [
    "compact_current_state",
    "current_state_table",
    "daily_violation_counts",
    "ingest_workbooks",
    "missing_value_check",
    "read_counts",
    "read_current_state",
    "unmatched_key_stream",
]
