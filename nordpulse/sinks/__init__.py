"""Writers: append-only archives, upsert tables, topic records and audit rows."""
