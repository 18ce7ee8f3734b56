"""Operators that prepare text corpora, pages, chats and vectors for language-model training."""
