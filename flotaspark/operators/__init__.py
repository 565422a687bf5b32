"""DataFrame operators over the fleet tables. Each takes DataFrames, returns a DataFrame."""
