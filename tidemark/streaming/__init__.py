"""The order load as restartable Structured Streaming jobs over arriving feed files."""
