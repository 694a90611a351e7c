"""DataFrame-to-DataFrame operators: concept sets, events, windows, cohorts, notes, summaries."""
