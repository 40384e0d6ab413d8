"""Logical plans of the warehouse: star schema, gold views, reports and GDP history."""
