"""Analytical jobs expressed as DataFrame plans."""
