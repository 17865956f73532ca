"""Column expressions. All except ``measures`` use built-in functions and run in the JVM."""
