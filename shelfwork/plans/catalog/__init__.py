"""MARC catalogs: loading, validating, merging and modelling bibliographic records."""
