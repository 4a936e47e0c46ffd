"""Jobs: each function reads a dataset folder and returns a result DataFrame."""
