"""Operators that prepare text, web pages, vectors and chats for model training."""
