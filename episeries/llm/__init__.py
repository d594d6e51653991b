"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Nothing else in the library imports this package.
"""
