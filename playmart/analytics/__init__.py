"""Reports on plays, listeners, sessions, artists and traffic."""
