"""Machine learning models trained on the graph and event logs, with training and scoring on Spark."""
