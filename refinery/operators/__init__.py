"""Lazy DataFrame transformations: cleaning, models, checks and analytics."""
