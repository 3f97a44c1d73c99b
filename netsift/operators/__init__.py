"""DataFrame-to-DataFrame operators for profiling, features, clustering and detection."""
