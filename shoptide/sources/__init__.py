"""Schemas, decoders and source readers for the shop's feeds."""
