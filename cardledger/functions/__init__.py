"""Column expressions for cell parsing, message serialisation, timestamps, text and money."""
