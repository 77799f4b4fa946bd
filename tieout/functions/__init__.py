"""Native Spark column expressions that do not require Python workers."""
