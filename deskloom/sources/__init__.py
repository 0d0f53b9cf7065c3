"""Data sources and sinks: input tables, file directories and committed outputs."""
