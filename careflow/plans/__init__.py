"""Entry points: each job reads its tables from a folder and returns its result."""
