"""Consolidate, parse, validate and update the invoice history."""
