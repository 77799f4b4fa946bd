"""Change data capture (CDC) processing for both sides of a comparison."""
