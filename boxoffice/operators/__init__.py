"""Table-to-table jobs. Each takes DataFrames and returns a DataFrame; none collects rows."""
