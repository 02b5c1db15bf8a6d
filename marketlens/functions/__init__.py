"""Column expressions shared by the marketplace jobs."""
