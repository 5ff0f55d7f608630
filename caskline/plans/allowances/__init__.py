"""Vendor rebate reports for the claims team."""
