"""DataFrame transformations from raw samples to condition intervals and dwell totals."""
