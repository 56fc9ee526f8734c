"""Analyses, implemented as DataFrame transformations.

Unless documented otherwise, strings are compared exactly and sorted by code point, duplicate rows
are counted, ties are broken by the smallest term, code or title, and nulls rank last.
"""
