"""Inventory history: stock ledgers, valuation, days of cover, and allocation of lots to orders."""
