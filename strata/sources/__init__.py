"""Readers and writers: raw tables, CSV extracts and the layered warehouse."""
