"""NumPy helpers for processing individual images and video clips in Spark tasks."""
