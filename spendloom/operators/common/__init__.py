"""Domain-independent operators that are robust to data skew."""
