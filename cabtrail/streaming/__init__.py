"""Structured Streaming jobs over landing folders and the live feed.

Each job is a class that stores its tables and checkpoints in one folder. ``start`` takes a
streaming DataFrame and returns the running queries; restarting with the same folder resumes with
exactly-once guarantees. ``result`` reads the current state of the output table.
"""
