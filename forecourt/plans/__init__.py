"""Lazy query plans that transform raw rows into cleaned entities, the star schema and the tank history."""
