"""Table-level transformations: silver cleaning, the star schema and the reports."""
