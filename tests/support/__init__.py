"""Test helpers: builders for small inputs and brute-force reference implementations of the jobs."""
