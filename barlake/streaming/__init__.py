"""Continuous loading of landed deliveries."""
