"""Text, dialogue and vector operators for preparing language-model training data."""
