"""Readers for the inputs of the monitoring jobs.

Every reader takes a path (or connection options) from its caller; nothing
here knows where a deployment keeps its data.
"""
