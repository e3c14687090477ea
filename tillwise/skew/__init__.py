"""Skew-resistant joins, top-k selection and window functions for data with hot keys."""
