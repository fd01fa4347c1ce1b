"""Interpretable fraud rules: extraction from models, formatting and evaluation."""
