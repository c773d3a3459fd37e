"""Operators that convert a web crawl into training data for language models.

The rest of the library does not depend on this package. Unless documented otherwise, each operator
takes a DataFrame with an integer ``doc_id`` and a string ``text`` and passes other columns through.
Added columns overwrite input columns of the same name.
"""
