"""Output tables for jobs. All writes are idempotent; each table supports only one writer at a time."""
