"""Jobs and reports built from the operators; each reads the raw tables."""
