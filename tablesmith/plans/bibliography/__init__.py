"""Load XML citation records into journal, author, article and authorship tables."""
