"""DataFrame-to-DataFrame steps: profiling, cleaning, reports, audit trail, deltas."""
