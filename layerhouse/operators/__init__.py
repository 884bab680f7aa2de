"""Table rules: keep-latest, validity ranges, surrogate keys, lookups, components."""
