"""Readers: the raw tables, the catalog and external SQL systems."""
