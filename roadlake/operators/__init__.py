"""Batch DataFrame operators over messages, stored feeds and journeys."""
