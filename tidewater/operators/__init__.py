"""DataFrame operators: windows, projections, dedup, sharding, merges."""
