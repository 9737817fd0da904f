"""Readers and writers of the catalog, mapping, bank groups, facts and query log."""
