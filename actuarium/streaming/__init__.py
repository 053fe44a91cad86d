"""Structured Streaming jobs over the lifecycle log and payments."""

from actuarium.streaming.lifecycle_stream import (
    claim_status_updates,
    compact,
    current_state,
    file_stream,
    ingest_transactions,
    paid_to_date_updates,
    write_changes,
)

__all__ = [
    "claim_status_updates",
    "compact",
    "current_state",
    "file_stream",
    "ingest_transactions",
    "paid_to_date_updates",
    "write_changes",
]
