"""Column expressions for timestamps, names, amounts, file names and strict text parsing. All run inside the JVM."""
