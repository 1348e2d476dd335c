"""Column expressions: text folding, codes, dates and scores."""
