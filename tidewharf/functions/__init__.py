"""Column expressions: cleaning rules, dates, labels and measures."""
