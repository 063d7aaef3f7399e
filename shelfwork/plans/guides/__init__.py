"""Crawling, text extraction and topic modelling for research guide web pages."""
