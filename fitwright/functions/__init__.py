"""Column expressions and scalar helpers. Nothing here triggers a Spark job."""
