"""Column -> Column building blocks.  All are built-in Spark expressions (no UDFs),
so they stay inside whole-stage code generation."""
