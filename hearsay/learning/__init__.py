"""Supervised learning from human ratings and unsupervised learning from posts."""
