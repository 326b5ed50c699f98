"""Reports on filers, form types and filing history."""
