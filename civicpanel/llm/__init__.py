"""Training-data operators: deduplication, search, filtering, mixing and encoding of text corpora."""
