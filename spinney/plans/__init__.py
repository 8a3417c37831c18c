"""Whole jobs. Each takes a session and the folder of the input tables, and returns its result.

A job that also writes tables takes ``output_dir``, and by default uses a new folder in the shared one.
"""
