"""Machine learning models trained on warehouse data and evaluated against actual outcomes."""
