"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing.

Nothing else in the library depends on this package.
"""
