"""DataFrame -> DataFrame operators. None creates a session, collects rows or names a path."""
