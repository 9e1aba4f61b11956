"""Ratings, forecasts and player profiles fitted on the match and delivery tables."""
