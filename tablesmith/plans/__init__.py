"""Jobs and reports, organized into one package per domain."""
