"""Search indexes and discovery across catalog, harvest and guides."""
