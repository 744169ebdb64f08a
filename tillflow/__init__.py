"""Streaming and batch analytics for an online shop's event log, on Apache Spark."""
