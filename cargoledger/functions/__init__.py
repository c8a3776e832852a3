"""Column expressions used by the reports: codes, text, money."""
