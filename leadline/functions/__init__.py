"""Column expressions for text, dates and payment terms. All of them run inside the JVM."""
