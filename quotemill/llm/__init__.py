"""Text corpus preprocessing for language-model training.

Operators take DataFrames of documents with at least ``doc_id`` and ``text``. Unless documented
otherwise, they return one row per input row, with their output columns after the input columns. An
output column replaces any input column of the same name, and extra columns never affect the result.
Words are delimited by ASCII whitespace, and a null text has no words.

Operators that compare documents scan their input several times, so pass them a materialized table.
"""
