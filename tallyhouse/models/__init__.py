"""Models trained on the order history: demand, pricing, reseller behaviour and data quality checks."""
