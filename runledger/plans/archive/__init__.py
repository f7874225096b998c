"""Run archive ingestion and maintenance."""
