"""Column expressions used by the jobs: time text, JSON arguments, codes."""
