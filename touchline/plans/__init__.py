"""Named queries, each a function of (spark, data folder) returning a DataFrame, grouped by stage."""
