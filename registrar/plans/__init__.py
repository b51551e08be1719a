"""Jobs of (spark, data_dir): load the tables, run one operator, write what it changes."""
