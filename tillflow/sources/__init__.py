"""Input sources: stored tables, topics and tables replayed as streams."""
