"""Painting archive analysis: object detection, cropping and comparison of authors by the objects they paint."""
