"""General DataFrame operators; each takes column names and parameters."""
