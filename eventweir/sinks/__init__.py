"""Table and log sinks. All writes are idempotent, so retries do not duplicate rows."""
