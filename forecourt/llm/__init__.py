"""Operators that turn a corpus of documents into training data for language models.

All operators except clustering take a DataFrame with an integer ``doc_id`` and a ``text``. Unless noted otherwise:

- null text is treated as empty, and empty input produces empty output;
- a null ``doc_id`` sorts last;
- every input row gets its own result, and rows with the same id and text get the same result;
- other columns are never read, and are overwritten if they share a name with an output column.
"""
