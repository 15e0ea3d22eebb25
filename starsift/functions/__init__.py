"""Column expressions for review text, timestamps and ratings. All of them run in the JVM."""
