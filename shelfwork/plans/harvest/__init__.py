"""Dublin Core records harvested from OAI-PMH providers."""
