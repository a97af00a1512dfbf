"""Sync a warehouse's dimension and fact tables from a change data capture (CDC) feed."""

__version__ = "0.1.0"
