"""Readers that turn landed raw tables into typed rows."""
