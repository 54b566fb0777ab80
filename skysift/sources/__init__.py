"""Readers, decoders and writers of tables and files."""
