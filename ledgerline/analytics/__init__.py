"""DataFrame transformations for analysing the raw feed, exchange rates and stored order lines."""
