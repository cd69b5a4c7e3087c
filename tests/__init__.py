"""Library tests and test data helpers."""
