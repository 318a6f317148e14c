"""Readers and writers: typed source tables, JDBC extracts, the history log and stored tables."""
