"""Machine learning models trained on the fact table."""
