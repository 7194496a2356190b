"""Batch jobs. Each job publishes all of its tables to a warehouse in a single commit."""
