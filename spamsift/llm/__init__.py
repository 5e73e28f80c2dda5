"""Operators that clean, score and mix text collections for language-model training."""
