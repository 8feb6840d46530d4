"""Statistical models trained on scan records and the run log."""
