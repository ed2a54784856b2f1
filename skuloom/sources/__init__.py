"""Readers that parse and validate raw data from suppliers and public catalogs."""
