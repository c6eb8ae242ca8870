"""Brute-force reference implementations of the jobs in row-by-row Python, sharing no code with the library."""
