"""Training data preparation for language models: scoring, deduplication, search and tokenization.

Operators take a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full; a task's memory use is proportional to its longest text.
- Every input row produces its own result, including duplicates and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Other columns never affect a result. Added columns overwrite existing columns of the same name.

Nothing else in the library depends on this package.
"""
