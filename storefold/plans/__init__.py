"""Jobs: each reads a lake root and returns the DataFrame of one published table."""
