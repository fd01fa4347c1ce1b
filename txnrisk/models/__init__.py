"""Fitting, comparing, explaining and saving fraud classifiers."""
