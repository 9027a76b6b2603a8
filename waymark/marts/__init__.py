"""DataFrame transformations for the four data products: enriched messages, user mart, zone mart and recommendations."""
