"""Structured Streaming versions of the migration and of the keyed-store upsert."""

from formshift.streaming.visits import migrate_stream, upsert_stream

__all__ = ["migrate_stream", "upsert_stream"]
