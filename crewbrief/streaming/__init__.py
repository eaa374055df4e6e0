"""Structured Streaming jobs for the three feeds: snapshot pages, work-order
replies and LMS results."""
