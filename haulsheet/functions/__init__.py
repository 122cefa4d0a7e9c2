"""Column expressions: text, patterns, times and paths, all evaluated in the JVM."""
