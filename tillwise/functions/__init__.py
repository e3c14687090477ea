"""Column expressions composed of built-in Spark functions. None of them triggers a Spark job."""
