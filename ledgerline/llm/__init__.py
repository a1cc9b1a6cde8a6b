"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames (``documents``: doc_id, text, lang, source;
``pages``: page_id, url, html) and returns a DataFrame.  ``jobs`` applies
each of them to the tables of a folder.
"""
