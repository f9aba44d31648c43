"""Whole jobs: each reads the ticket tables from a folder and returns a DataFrame."""
