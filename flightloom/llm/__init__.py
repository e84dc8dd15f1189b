"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with the columns `doc_id` and `text`. Unless documented otherwise:

- Texts are never truncated, and null text is treated as an empty string.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- `doc_id` may be null or duplicated. Rows are the same document only if both id and text match.
- Other columns never affect the result. Added columns overwrite existing columns of the same name.
"""
