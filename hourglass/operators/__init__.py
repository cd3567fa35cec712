"""Domain operators: each takes and returns DataFrames."""
