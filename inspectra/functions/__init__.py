"""Column expressions shared by every job: text, rules, dates, keys, rounding."""
