"""Test utilities: synthetic inputs, brute-force reference implementations of the jobs, and comparison helpers."""
