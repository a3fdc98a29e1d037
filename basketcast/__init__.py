"""Spark pipeline that builds a purchase model, target list and return estimate from sessions."""
