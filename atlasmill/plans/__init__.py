"""Batch jobs, composed from the operators. They take DataFrames and targets, never input paths."""
