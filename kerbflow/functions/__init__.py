"""Column expressions composed only of built-in Spark functions, so they run inside the JVM."""
