"""Recipes and jobs that compose the operators over the loan tables."""
