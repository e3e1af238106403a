"""Text operators for building language-model training data."""
