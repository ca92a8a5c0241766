"""DataFrame-in, DataFrame-out operators for profiling, joining, features and evaluation."""
