"""Readers for the input tables and decoders for the files stored in them."""
