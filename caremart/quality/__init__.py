"""Data quality checks: pre-load feed profiling and post-load audits."""
