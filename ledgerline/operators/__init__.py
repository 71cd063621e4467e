"""DataFrame transformations for cleaning, conversion and reporting."""
