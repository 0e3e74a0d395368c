"""Models trained on clean trips. Each is fitted, saved, and reloaded for scoring."""
