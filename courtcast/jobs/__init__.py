"""End-to-end, path-based jobs that read inputs, apply operators, and write results, reports and quarantine tables."""
