"""Consent-aware sensor lakehouse on Spark.

Raw customer registrations, phone accelerometer readings and step-trainer
device readings land as JSON.  The jobs in this package keep only people who
consented to research, deduplicate their records, restrict both sensor feeds to
those people and their devices, and align the feeds on person and time into a
training table.  Every job is a DataFrame plan; I/O stays at the edges.
"""

__all__ = ["schemas"]
