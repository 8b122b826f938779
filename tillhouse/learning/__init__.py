"""Models trained on warehouse data. Each is saved and evaluated on a holdout set."""
