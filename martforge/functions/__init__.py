"""Column expressions: ID clean-up, label codes, junk-date tests, strict parsing and calendar attributes."""
