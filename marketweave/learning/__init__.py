"""Models trained on the interaction history."""
