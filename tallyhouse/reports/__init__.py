"""Stock, quantity and revenue reports, published as views and exports."""
