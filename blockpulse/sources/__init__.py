"""Readers for the captured feed reads and the account tables, with schema checks."""

from blockpulse.sources.tables import (
    ACCOUNT_TXN_SCHEMA,
    CHARGEBACK_SCHEMA,
    FRAME_SCHEMA,
    PEER_HEAD_SCHEMA,
    SEQUENCE_SCHEMA,
    read_account_txns,
    read_chargebacks,
    read_frames,
    read_peer_heads,
    read_sequence,
    read_table,
)

__all__ = [
    "ACCOUNT_TXN_SCHEMA",
    "CHARGEBACK_SCHEMA",
    "FRAME_SCHEMA",
    "PEER_HEAD_SCHEMA",
    "SEQUENCE_SCHEMA",
    "read_account_txns",
    "read_chargebacks",
    "read_frames",
    "read_peer_heads",
    "read_sequence",
    "read_table",
]
