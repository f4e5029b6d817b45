"""Warehouse models: staging, transformations, star schema and marts.

A model is a function that takes DataFrames and returns a DataFrame. It is named after its output
table, and its parameters are named after its input tables.
"""
