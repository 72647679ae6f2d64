"""Operators that clean, label, deduplicate and mix text for language-model training."""
