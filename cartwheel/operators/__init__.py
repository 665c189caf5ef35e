"""DataFrame-to-DataFrame operators: cleaning, metrics, rankings, segments, subtotals, rules."""
