"""Video processing: frame sampling, preprocessing, style transfer and clip assembly."""
