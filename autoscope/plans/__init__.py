"""Named jobs: each reads the tables under a base folder and returns a DataFrame."""
