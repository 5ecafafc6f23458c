"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Unless documented otherwise, operators read the `doc_id` and `text` columns and follow these rules:

- Null text is treated as an empty string, and invalid UTF-8 becomes the replacement character.
- Documents are always processed whole. A task holds about 1 MB of text at a time, or a single
  document if it exceeds that size.
- Every row gets a result, including duplicates and rows with null ids. Empty input yields no rows.
- Added columns overwrite input columns of the same name; other columns pass through unchanged.

Intermediate results are written to the session's checkpoint directory to survive executor loss.
"""
