"""Derived tables used by reports and models: the delivery mart, routes and order features."""
