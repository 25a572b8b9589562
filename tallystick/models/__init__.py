"""Models trained on the trade feeds."""
