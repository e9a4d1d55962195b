"""Baseline models for validating that a dataset and its cache are suitable for training."""
