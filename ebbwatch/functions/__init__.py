"""Column expressions that compute one value per row and never trigger a Spark job."""
