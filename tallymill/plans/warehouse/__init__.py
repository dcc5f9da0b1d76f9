"""Cross-domain utilities: SQL over typed views of the raw tables, and keyed table maintenance."""
