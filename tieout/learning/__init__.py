"""Models trained on comparison results: risk scoring, root causes, rules and record linkage."""
