"""Column expressions shared by the jobs: time windows, payload tests, marks."""
