"""Structured Streaming ingestion of link lines and title lines."""
