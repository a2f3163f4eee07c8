"""Data sources and storage: paginated feeds, page files and the bronze, silver and gold layers."""
