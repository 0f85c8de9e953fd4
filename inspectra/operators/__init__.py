"""Table-level operators: cleansing, violation extraction, star schema, features, marts, reports, model."""
