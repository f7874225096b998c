"""Load-test report metrics, computed from execution headers."""
