"""Column expressions for JSON access, type coercion and display formatting. All run in the JVM."""
