"""Readers and writers for ZIP archives, Stata files, the stored panel, series datasets and updatable tables."""
