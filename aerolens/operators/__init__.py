"""Reusable relational steps over DataFrames.  Column names are arguments, so the
steps work on any table; only ``aerolens.plans`` knows the booking schema."""
