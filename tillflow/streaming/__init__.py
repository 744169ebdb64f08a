"""Structured Streaming jobs, and the application that runs the core jobs together."""
