"""Models trained on stored scores, so new tickets can be scored without paid requests."""
