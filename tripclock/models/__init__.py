"""Feature engineering, training, evaluation and persistence for trip duration models."""
