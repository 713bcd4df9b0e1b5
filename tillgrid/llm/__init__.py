"""Text corpus preparation for language-model training: filter, deduplicate, mix, encode and shard.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns may
have any names: reports ignore them, and filters pass them through unchanged. IDs should be unique,
but null and duplicate IDs are accepted, and each operator documents how it handles them.
"""
