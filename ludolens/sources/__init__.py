"""Readers and writers for input tables, their raw JSON payloads and the output warehouse."""
