"""Reusable DataFrame operators composed by the table builders."""
