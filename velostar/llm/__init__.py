"""Training-data operators: cleaning, deduplication, encoding and packing of text corpora."""
