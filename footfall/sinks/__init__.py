"""Retry-safe sinks for batch tables, keyed tables, rankings and topics."""
