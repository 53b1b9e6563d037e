"""Brute-force Python reference implementations of the queries, sharing no code with the library.

Each public function is named after its query, takes ``Tables`` and returns the rows as tuples.
"""
