"""Spatial network analyses: zones, flows, travel times, districts and roads."""
