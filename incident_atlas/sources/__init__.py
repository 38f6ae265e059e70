"""Data readers and writers. Writes are atomic, and existing data is never overwritten or deleted."""
