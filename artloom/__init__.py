"""Spark jobs for processing image, document, chat and video datasets."""
