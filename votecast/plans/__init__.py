"""Jobs of the season vote forecast, each a function of (spark, tables_dir)."""
