"""Table builders and query plans, each a DataFrame -> DataFrame function."""
