"""Readers and writers: source tables, stored layers, JSON landing files."""
