"""Row and column operators: projections, stamps, keyed merges, audits and profiles."""
