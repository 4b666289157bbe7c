"""Column expressions for JSON, timestamps, text and URLs. All of them run inside the JVM."""
