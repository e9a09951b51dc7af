"""DataFrame operators: each takes and returns DataFrames for all sites at once."""
