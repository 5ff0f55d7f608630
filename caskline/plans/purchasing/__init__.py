"""Purchasing reports: demand, weeks of supply, reorder quantities and purchase orders."""
