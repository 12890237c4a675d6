"""Jobs that prepare training text: tokens, near duplicates, language, mixing, filters, vector search."""
