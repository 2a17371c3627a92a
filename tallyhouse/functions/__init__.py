"""Column expressions that use Spark built-in functions so they benefit from code generation."""
