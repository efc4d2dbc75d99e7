"""Spend analysis: price comparisons and turnover by supplier."""
