"""Preparing text collections for language-model training: filters, de-duplication, tokens and shards."""
