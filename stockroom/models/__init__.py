"""Statistical models trained on the raw layer and the run log."""
