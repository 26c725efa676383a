"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames with ``doc_id`` and ``text`` columns (others
are ignored or passed through) and returns a DataFrame.  Nothing else in the
library imports this subpackage.
"""
