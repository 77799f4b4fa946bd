"""Operators for joining two tables, comparing their rows by key and repairing the copy."""
