"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Unless documented otherwise, every operator follows the same contract:

- It reads the integer ``doc_id`` and string ``text`` columns and returns one row per input row.
  Other columns are ignored regardless of their names. Empty input produces empty output.
- Null text is treated as an empty string, and long text is never truncated.
- IDs may be null or duplicated. Rows with the same ID and text get the same result.
- ``drop_*`` functions return the retained rows unchanged, with all their columns.
"""
