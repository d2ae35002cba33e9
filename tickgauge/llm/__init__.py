"""Text corpus preprocessing for LLM training: filtering, deduplication, scanning, tokenization and packing.

Operators take a DataFrame of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``) and
read only those columns, so extra columns never cause name collisions. Null text is treated as empty, and an empty
input produces an empty result. Nothing else in the library depends on this package.
"""
