"""Text preprocessing for LLM training: cleaning, deduplication, mixing, tokenization and sharding.

The operators take a DataFrame of documents with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string, and text is always processed in full.
- Each ID identifies one document. Rows with a null ID are excluded from all results.
- Additional columns may have any name. Reports ignore them, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
