"""Column expressions shared by the jobs: message fields, keys, dates."""
