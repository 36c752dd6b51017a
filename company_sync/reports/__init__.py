"""Read-only reports on the backlog, cross-company consistency, stock and orders."""
