"""Brute-force reference implementations of queries that cannot be expressed in SQL.

They operate on lists of dicts and parse with `xml.dom.minidom` and `html.parser` rather than the
library's parsers, so they share no logic with the code under test.
"""
