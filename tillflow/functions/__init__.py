"""Column expressions for payloads, keys and timestamps, usable on both batch and streaming DataFrames."""
