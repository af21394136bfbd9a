"""Column expressions for text, count, Avro and JSON log payloads."""
