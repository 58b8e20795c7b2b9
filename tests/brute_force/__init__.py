"""Brute-force Python reference implementations that share no code with the library."""
