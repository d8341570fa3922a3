"""The named jobs, one module per data set."""
