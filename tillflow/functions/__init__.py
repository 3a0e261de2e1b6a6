"""Column expressions for parsing payloads, timestamps, monetary amounts and names."""
