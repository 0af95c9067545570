"""Batch jobs that load, repair and maintain the warehouse's tables."""
