"""Column expressions: text cleaning, tokenizing, sequence shaping."""
