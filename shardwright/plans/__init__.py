"""Build plans: validated mappings, index definitions and build requests."""
