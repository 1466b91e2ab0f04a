"""Inclusion dependency discovery, hash puzzles, chunked messages, bitmaps and Bloom filters on Spark."""

__version__ = "0.1.0"
