"""Trip-duration analytics on Spark: from raw meter records to reports, models and estimates."""

__version__ = "0.1.0"
