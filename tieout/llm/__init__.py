"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns; mixing also requires
``source``. They handle edge cases consistently, with specifics in each operator's docstring:

- Null text is treated as an empty string, and empty input produces empty output.
- IDs may be null or duplicated. Each row is treated as a separate document.
- Other columns are passed through or ignored. Output columns overwrite columns of the same name.

Nothing else in the library depends on this package.
"""
