"""Core DataFrame transformations for the pipeline from GPS segments to revenue."""
