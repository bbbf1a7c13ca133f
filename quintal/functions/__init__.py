"""Column expressions. These only build query plans and never trigger a Spark job."""
