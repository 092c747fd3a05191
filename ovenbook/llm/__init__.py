"""Preparing text for language-model training: scoring, cleaning, packing and formatting."""
