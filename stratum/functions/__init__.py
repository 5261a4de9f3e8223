"""Scalar column expressions shared by the models and checks."""
