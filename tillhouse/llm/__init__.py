"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take *documents*: a DataFrame with an integer ``doc_id``
and a string ``text``. All operators handle edge cases consistently:

- Null text is treated as an empty string.
- ``doc_id`` may be null or duplicated. Reports have one row per input row, and nulls sort last
  wherever the lowest id takes precedence.
- Other columns are never read, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Texts are processed whole. A task must fit its longest text in memory, but never a full partition.

Nothing else in the library depends on this package.
"""
