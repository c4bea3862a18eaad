"""Statistics, feature engineering, models, evaluation and tuning on ``pyspark.ml``."""
