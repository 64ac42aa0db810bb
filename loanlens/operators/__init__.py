"""Reusable DataFrame operators that carry a rule of their own."""
