"""Models trained on the cleaned tables. Training and scoring both run on Spark."""
