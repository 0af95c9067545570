"""Read-only reports on events, message delivery and stored tables."""
