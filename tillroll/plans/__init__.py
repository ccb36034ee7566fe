"""Jobs: each reads the raw tables in a folder, runs operators, stores what it must and returns a DataFrame."""
