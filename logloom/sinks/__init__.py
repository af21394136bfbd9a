"""Sinks other than logs: tables with idempotent writes, and message endpoints."""
