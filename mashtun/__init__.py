"""Spark jobs that load paginated brewery feeds into bronze, silver and gold tables."""
