"""Read-only reports on sales, dimension members and warehouse health."""
