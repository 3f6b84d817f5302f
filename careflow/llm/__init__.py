"""Preparation of text for language-model training: formatting, archives, filters, near duplicates, packing."""
