"""Text corpus preprocessing for language model training.

The operators cover language identification, near-duplicate removal, quality scoring, PII redaction
and source mixing, and output shards, token files or packed sequences. ``queries`` applies each of
them to a directory of tables. Nothing else in the library depends on this package.
"""
