"""DataFrame transformations: parsing, cleansing, merging, validation and star schema aggregation."""
