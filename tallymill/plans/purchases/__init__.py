"""Spending analysis of card purchases by cardholder, payment method, amenity and date."""
