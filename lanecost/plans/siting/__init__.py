"""Queries for geolocation and warehouse siting."""
