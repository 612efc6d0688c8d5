"""Models trained on comment data using Spark ML or DataFrame operations."""
