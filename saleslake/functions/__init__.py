"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they run inside whole-stage code generation."""
