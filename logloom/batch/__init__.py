"""One-off batch jobs that process an entire log or table.

Rerunning an interrupted job with the same idempotency ``token`` writes only the outputs that did
not complete.
"""
