"""Jobs: each takes a session and the folder of stored tables and returns a DataFrame."""
