"""Batch and streaming e-commerce clickstream analytics: hot items, page views and visitors."""
