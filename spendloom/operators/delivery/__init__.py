"""Delivery performance: on time in full (OTIF), rankings, early warnings and risk."""
