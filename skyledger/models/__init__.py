"""Models trained on Spark without sampling and evaluated on held-out data."""
