"""Generic DataFrame transformations and model fitting, independent of business-specific column names."""
