"""Models trained on warehouse data. Each model is saved, and the saved copy is used for scoring."""
