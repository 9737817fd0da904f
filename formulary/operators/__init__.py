"""DataFrame operators: profiling, resolution, matching and evaluation."""
