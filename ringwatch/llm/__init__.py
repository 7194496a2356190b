"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` unless documented otherwise. Those that add columns preserve
all other columns and overwrite any with the same name. Empty input gives an empty result, and texts are never
truncated. ``queries`` applies each operator to its table. Nothing else in the library depends on this package.
"""
