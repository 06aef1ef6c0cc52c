"""Readers for landed deliveries: delimited lines, CSV folders, zip archives, the landing log."""
