"""Text preprocessing for LLM training: filtering, deduplication, pseudonymisation, tokenisation and archiving.

Nothing else in the library depends on this package.
"""
