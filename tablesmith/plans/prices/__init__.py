"""Price corrections that atomically update a track and an invoice line, and their change journal."""
