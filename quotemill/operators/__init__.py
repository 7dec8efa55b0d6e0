"""Market-data transformations. Each takes DataFrames and returns a DataFrame."""
