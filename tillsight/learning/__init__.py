"""Model training, tuning, explainability and persistence."""
