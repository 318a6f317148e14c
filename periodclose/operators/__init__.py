"""DataFrame operators of the closing jobs."""
