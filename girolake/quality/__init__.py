"""Data quality tests that gate a build, and source data profiling."""
