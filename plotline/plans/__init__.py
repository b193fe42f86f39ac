"""End-to-end jobs over the stored tables: history builds, reloads, exports and reports."""
