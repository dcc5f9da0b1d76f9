"""Colour-naming survey data: colour space conversions and classifiers that predict colour names."""
