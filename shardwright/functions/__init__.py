"""Column expressions for hashing, text analysis, numbers and timestamps. All run inside the JVM."""
