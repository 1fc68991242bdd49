"""Column expressions with their own semantics, built from Spark built-ins so
they run inside whole-stage code generation."""
