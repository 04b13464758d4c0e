"""Helpers for building test inputs and comparing results. All rows and files are synthetic."""
