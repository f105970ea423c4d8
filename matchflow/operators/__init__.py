"""Reusable DataFrame operators that stay correct and balanced at scale."""
