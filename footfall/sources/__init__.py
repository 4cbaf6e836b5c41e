"""Readers for log files, stored tables, topics and generic event feeds."""
