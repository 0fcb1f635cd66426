"""Jobs: each reads the input tables under a folder and returns a result DataFrame."""
