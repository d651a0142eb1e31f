"""Readers and writers: schedule exports, sheets, services, collections, CSV and SQL."""
