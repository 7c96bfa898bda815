"""Readers, writers and providers for all storage and remote service I/O."""
