"""Fuel-infrastructure registries on Spark: cleaning, a star schema, audits and analyses."""
