"""Readers and writers: raw files, warehouse tables and the library's own output tables."""
