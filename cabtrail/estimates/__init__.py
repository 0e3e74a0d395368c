"""Sketches, sampling and similarity search that trade accuracy for lower cost."""
