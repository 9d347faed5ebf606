"""Named jobs over a folder of stored tables; each returns its result as a DataFrame."""
