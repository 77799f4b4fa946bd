"""Report outputs: evidence datasets, a manifest and a static dashboard."""
