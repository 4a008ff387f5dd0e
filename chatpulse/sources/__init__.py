"""Readers and decoders for stored tables, broker records, API responses and corpora."""
