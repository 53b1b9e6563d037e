"""Endpoint store maintenance: edits, validation, pagination, hierarchy checks and dry runs."""
