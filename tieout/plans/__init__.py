"""Comparison configuration: definitions, the definition registry and column layouts."""
