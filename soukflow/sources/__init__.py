"""Readers: the landing folders, the export files and the rate series."""
