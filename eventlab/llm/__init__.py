"""Operators for preparing language-model training data: deduplication,
language and quality models, source mixing, tokenization and sharding."""
