"""Analyses of archived poll responses: counters, health, nodes and models."""
