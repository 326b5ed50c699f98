"""Approximate queries with documented error bounds, backed by compact, mergeable sketches."""
