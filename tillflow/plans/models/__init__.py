"""Models trained on historical lake data and evaluated on later purchases."""
