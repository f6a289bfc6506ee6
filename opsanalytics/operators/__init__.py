"""Reusable DataFrame operators: relational, reshaping, ranking and statistics."""
