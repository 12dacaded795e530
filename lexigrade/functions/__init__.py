"""Column expressions for text, labels and vectors. All of them run inside the JVM."""
