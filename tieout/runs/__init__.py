"""End-to-end run orchestration, from a request or registry entry to a published report."""
