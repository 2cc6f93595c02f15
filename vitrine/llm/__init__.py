"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and sharding.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns pass through, and a
column that an operator adds replaces an input column of the same name. Empty input produces an empty result.
"""
