"""DataFrame-to-DataFrame operators: reports, cleaning, features, warehouse, models."""
