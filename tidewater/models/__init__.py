"""Model training and scoring on ``pyspark.ml`` with explicit, fixed parameters."""
