"""DataFrame operators: each takes a DataFrame (and parameters) and returns one."""
