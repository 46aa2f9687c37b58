"""Statistical models of baseline traffic."""
