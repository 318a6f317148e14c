"""End-to-end closing jobs: they compose operators, store tables and return results."""
