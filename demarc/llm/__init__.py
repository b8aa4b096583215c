"""Text corpus preparation for language-model training. Nothing else in demarc depends on this package."""
