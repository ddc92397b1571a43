"""Schema-agnostic operators: range joins, ranking, rollups, rules, change
folding, surrogate keys, hierarchies, normalisation and file layout."""
