"""Analyses of lateness, review scores, sellers, buyers and geography, as DataFrame transformations."""
