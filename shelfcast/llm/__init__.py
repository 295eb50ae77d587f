"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take and return DataFrames. Documents have the columns `doc_id` (an integer) and `text`.
Columns added by an operator overwrite input columns of the same name, and all other columns pass
through. Nothing else in the library depends on this package.
"""
