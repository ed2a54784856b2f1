"""Batch jobs built from the sources, operators and matching packages."""
