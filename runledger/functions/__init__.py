"""Column expressions for formats, digests, time handling and exact arithmetic."""
