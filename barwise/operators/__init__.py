"""DataFrame-to-DataFrame operators: gate, indicators, ranges, deliveries, audits, runs and merges."""
