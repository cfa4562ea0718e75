"""Jobs: each reads the landed tables, runs operators and returns or writes results."""
