"""Preparing text for language-model training: tokens, mixtures, quality, duplicates, personal data and links."""
