"""Data sources: the purchase topic and the exported tables."""
