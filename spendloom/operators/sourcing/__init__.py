"""Operators for tenders, lots, contracts and price lists, and order compliance with them."""
