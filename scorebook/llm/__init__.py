"""Text preprocessing for language model training: filtering, deduplication, scoring, indexing and packing.

Text operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that
report on documents return only their documented columns and ignore all others. Operators that filter or
modify documents preserve all input columns, regardless of name. Null text is treated as an empty string,
and empty input produces empty output.
"""
