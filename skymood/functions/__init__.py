"""Column expressions: text cleaning and tokens, stop words, label encodings and tweet times."""
