"""Operators that turn crawled text, links and vectors into training data."""
