"""Data preparation, training, tuning, serving and explainability for classifiers."""
