"""Operators that prepare text corpora, embeddings and chats for model training."""
