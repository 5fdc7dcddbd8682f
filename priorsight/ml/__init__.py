"""Model inputs, exact splits and metrics, pyspark.ml models and batch scoring rules."""
