"""Text corpus and embedding preparation for model training."""
