"""Domain logic expressed as DataFrame transformations."""
