"""Pipelines composed from the operators: music, flights, posts and products."""
