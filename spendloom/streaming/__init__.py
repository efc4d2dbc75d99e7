"""Structured Streaming jobs that process warehouse receipt messages."""
