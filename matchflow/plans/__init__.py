"""Domain transformations, each a function from DataFrames to a DataFrame."""
