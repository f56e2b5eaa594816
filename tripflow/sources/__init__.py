"""Readers for landed trip files, the zone lookup and stored tables."""
