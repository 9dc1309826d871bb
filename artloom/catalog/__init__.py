"""Museum catalog jobs: image selection, artist credits, file downloads and reconciliation."""
