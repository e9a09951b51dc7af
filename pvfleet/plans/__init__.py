"""Jobs: read the tables, compose operators, write sinks, return results."""
