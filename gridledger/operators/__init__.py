"""Transformations from DataFrames to DataFrames.

They publish no outputs. A few store an intermediate result in scratch space, and so start work when called.
"""
