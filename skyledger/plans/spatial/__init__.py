"""Spatial reports based on proximity between locations."""
