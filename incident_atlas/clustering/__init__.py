"""k-means and related algorithms. Spark aggregates the rows; only models and fixed-size summaries are collected."""
