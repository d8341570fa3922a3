"""Column expressions shared by the jobs, and SQL functions for user queries."""
