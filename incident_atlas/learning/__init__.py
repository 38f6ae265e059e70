"""Count-based models, each evaluated on a 20% holdout set."""
