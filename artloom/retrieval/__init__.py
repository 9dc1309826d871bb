"""Retrieval-augmented generation (RAG): chunking, embeddings, vector search, chat history and prompts."""
