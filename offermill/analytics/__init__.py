"""Offer performance reports: funnels, attribution, rankings and click predictors."""
