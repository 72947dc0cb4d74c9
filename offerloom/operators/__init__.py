"""Marketplace business logic, implemented as storage-agnostic DataFrame transformations."""
