"""DataFrame-to-DataFrame operators: cleaning, star schema, reports, mining."""
