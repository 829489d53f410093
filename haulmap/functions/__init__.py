"""Column expressions for numbers, points and well-known text (WKT). All run in the JVM, without Python UDFs."""
