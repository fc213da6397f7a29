"""Statistical models of counties and hospitals, trained on Spark."""
