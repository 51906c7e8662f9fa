"""Read-only analyses of messages, schemas, dead letters and loaded rows."""
