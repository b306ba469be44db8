"""Sales analysis: revenue over time, product rankings and prices, baskets and reseller cohorts."""
