"""Directory operations and scratch space on shared storage."""
