"""Domain-free DataFrame operators used by the jobs."""
