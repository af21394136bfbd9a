"""Data sources: logs, the schema registry and landed tables."""
