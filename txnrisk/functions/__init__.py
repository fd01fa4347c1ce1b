"""Row-level and aggregate expressions, written as composable Spark SQL strings."""
