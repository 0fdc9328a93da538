"""Readers and decoders that turn stored bytes and JSON into typed rows."""
