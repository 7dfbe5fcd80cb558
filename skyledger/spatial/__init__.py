"""Spatial analysis of neighbouring cities. Distances are great-circle km and are correct across the antimeridian."""
