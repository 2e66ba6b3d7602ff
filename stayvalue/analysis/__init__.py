"""Analytical queries on rates, the catalog and the valuation, implemented as DataFrame transformations."""
