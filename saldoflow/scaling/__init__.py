"""Domain-agnostic utilities for skewed keys, large groups and long lineages."""
