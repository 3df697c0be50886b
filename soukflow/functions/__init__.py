"""Column expressions shared by the jobs: JSON value rules, time parsing, text keys."""
