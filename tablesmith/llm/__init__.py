"""Jobs that prepare text for training language models: scoring, deduplication, mixing and packing."""
