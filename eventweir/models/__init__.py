"""Models trained on the raw event table. Predictions are deterministic for a given input."""
