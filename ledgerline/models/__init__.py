"""Models trained on order lines to impute values that rules cannot and to support monitoring."""
