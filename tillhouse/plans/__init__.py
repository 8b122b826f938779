"""Lazy query plans that transform raw exports into the clean layer and the star schema."""
