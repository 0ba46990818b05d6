"""Playmart: a PySpark data warehouse for music-streaming activity."""

__version__ = "0.1.0"
