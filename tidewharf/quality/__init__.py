"""Data quality checks, result logging, profiling and the quality gate that fails invalid loads."""
