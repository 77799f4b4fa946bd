"""Distributed joins, ranking and graph traversals that handle heavily skewed keys."""
