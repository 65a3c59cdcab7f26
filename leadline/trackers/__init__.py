"""Manually maintained tracker sheets and the small mapping sheets that map codes to people and labels."""
