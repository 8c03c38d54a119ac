"""Readers and writers: lake layers, landed files, topics and relational tables."""
