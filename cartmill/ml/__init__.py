"""Models that predict whether a visit ends in a purchase."""
