"""DataFrame operators: validation, the polarity model, reports, submission records, tokens."""
