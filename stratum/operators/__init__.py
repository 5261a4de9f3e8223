"""Relational building blocks, checks and change handling over DataFrames."""
