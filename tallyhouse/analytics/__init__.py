"""Analytics beyond the standard reports, each implemented as a function of the cleaned tables."""
