"""Recommendation models trained on Spark, with embedding tables stored as DataFrames."""
