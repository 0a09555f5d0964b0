"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns.
Operators that add columns overwrite input columns of the same name and pass all others through.
An empty input produces an empty result with the usual schema.

The warehouse does not depend on this package.
"""
