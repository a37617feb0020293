"""Column expressions for timestamps, click payloads, IP addresses and sketches."""
