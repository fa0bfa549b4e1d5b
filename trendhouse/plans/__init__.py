"""Jobs: each reads the raw tables under a folder and runs one piece of the
pipeline end to end, returning a DataFrame."""
