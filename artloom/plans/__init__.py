"""End-to-end batch jobs: each takes input and output directories, chains the operators and writes its results."""
