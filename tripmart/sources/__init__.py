"""Readers and writers: delivered tables, landing folders and partitioned layers."""
