"""Readers for raw inputs and writers for modelled tables."""
