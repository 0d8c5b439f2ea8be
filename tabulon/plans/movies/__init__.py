"""The movie catalogue and its ratings."""
