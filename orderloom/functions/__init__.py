"""Column expressions for cleaning, parsing and formatting values. All of them run in the JVM."""
