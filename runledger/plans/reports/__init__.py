"""Load-test reports."""
