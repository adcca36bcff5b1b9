"""Jobs: each reads the data folder's tables and composes operators into one result."""
