"""Data sketches, statistical fits and machine learning models."""
