"""Datasets for fraud analysts: cases, review queues, user profiles and links between users."""
