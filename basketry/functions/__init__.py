"""Column expressions, argument validation and executor-side NumPy code. Nothing here triggers a Spark job."""
