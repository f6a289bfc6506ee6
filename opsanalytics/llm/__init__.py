"""Preparing text, chats, pages and vectors for training language models."""
