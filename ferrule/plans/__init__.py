"""Jobs with storage side effects, and named queries over a folder of stored tables."""
