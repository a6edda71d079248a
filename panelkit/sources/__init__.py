"""Readers and writers: export tables, CSV folders and the shared work area."""
