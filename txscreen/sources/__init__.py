"""Readers and decoders: topic tables, typed archives and the events adapter."""
