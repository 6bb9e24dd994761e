"""Operators that prepare web-scale text for training language models."""
