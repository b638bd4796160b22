"""DataFrame-to-DataFrame operators over trips, lookups and published metrics."""
