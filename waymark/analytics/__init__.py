"""Analyses beyond the four data products: data quality, mobility, places, zones, the contact graph and estimates."""
