"""Training-data operators: licence scans, near-duplicate joins, repeated-passage
removal, source mixing, archives, tokenisation and quality filters for corpora."""
