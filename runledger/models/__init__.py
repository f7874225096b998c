"""Statistical models learned from query history and archived runs."""
