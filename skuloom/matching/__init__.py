"""Product matching (entity resolution) across supplier catalogs."""
