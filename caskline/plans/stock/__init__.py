"""Inventory reports: count sheet, valuation, stockouts and dead stock."""
