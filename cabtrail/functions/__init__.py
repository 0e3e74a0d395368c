"""Column expressions for positions, paths, timestamps and text fields. All run inside the JVM."""
