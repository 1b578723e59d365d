"""Text preprocessing for language model training: filtering, scanning, encoding and packing.

A *documents* table has an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- null text is treated as empty, and text of any length is processed without truncation;
- ids may be null or duplicated, and per-document reports return one row per input row, so an
  empty input gives an empty result;
- other columns are ignored regardless of name, and filters pass them through unchanged.
"""
