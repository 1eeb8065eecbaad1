"""Column expressions for timestamps, canonical values, JSON, log lines and tokens."""
