"""Locate and diagnose differences between two tables, and evaluate alternative rules and join keys."""
