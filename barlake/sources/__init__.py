"""Readers for landed data and extractors that turn raw inputs into rows."""
