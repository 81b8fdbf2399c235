"""Readers and writers: landed documents, stored responses, layer tables."""
