"""Writers: text folders, per-batch folders and database tables."""
