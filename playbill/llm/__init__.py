"""Operators that prepare text corpora for training: archives, filters, de-duplication, search and encoding.

Every operator takes and returns DataFrames. :mod:`playbill.llm.jobs` applies
each one to a whole table of a source folder.
"""
