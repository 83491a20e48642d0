"""Column expressions. All use Spark built-in functions, so they run in generated JVM code."""
