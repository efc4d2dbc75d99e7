"""Data sources and storage: extracts, feeds, streams and the warehouse."""
