"""Data profiling jobs and reports on factors associated with departure delays."""
