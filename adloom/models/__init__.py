"""Distributed training and scoring of the click and conversion models."""
