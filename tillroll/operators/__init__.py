"""DataFrame-in, DataFrame-out operators: staging, marts, reports, checks, monitoring and ML."""
