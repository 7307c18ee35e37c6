"""Note retrieval: Markdown notes to a vector index, search hits, prompts and answers."""
