"""Domain operators: each is a function of whole DataFrames returning a DataFrame."""
