"""DataFrame operators that make up the extraction jobs."""
