"""Storage of uploaded files, indexed by the hashtags in their names."""
