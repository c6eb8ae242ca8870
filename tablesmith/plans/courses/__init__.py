"""Course module and author tables with key constraints, validation rules and audit logging."""
