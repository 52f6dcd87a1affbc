"""Price models trained on the full dataset with Spark, plus train/test splitting and evaluation."""

TARGET_COLUMN = "price"
