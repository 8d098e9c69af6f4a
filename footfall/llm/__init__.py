"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

Document operators read the `doc_id` and `text` columns and follow these rules unless documented otherwise:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null `doc_id` is a valid ID. Rows with the same ID but different text are distinct documents.
- Reports have one row per input row, so duplicate rows give duplicate results and empty input gives empty output.
- Other columns never affect the result, regardless of their names. Filters pass them through unchanged.
"""
