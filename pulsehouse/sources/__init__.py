"""Input readers and table storage for files, JSON bodies and relational databases."""
