"""Readers for the landed tables and guards for feed payloads."""
