"""Column expressions shared by the jobs: splitting, parsing and formatting."""
