"""Buyer reports: profiles, retention and suspicious activity."""
