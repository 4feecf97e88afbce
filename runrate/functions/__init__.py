"""Column expressions for months, labels and numbers. All use Spark built-in functions and are safe in ANSI mode."""
