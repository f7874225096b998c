"""BI queries over the sales star schema."""
