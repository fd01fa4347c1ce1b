"""Leakage-safe features, computed on the training history and looked up from it for later transactions."""
