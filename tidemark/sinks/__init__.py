"""Outputs: topic folders, search-index bulk requests and console lines."""
