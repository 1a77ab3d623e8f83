"""Preparation of training text for language models: counting, filtering, joining, mixing, packing."""
