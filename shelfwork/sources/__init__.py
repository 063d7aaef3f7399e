"""Readers for stored tables, OAI-PMH providers, page manifests, the web and MARCXML directories."""
