"""Operators that prepare text, chat, vector and web-page tables for model training."""
