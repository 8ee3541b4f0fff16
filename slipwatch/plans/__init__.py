"""Read-only queries. Each takes a session and the folder of input tables."""
