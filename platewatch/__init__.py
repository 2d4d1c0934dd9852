"""Platewatch: a Spark warehouse for food recalls, outbreaks and consumer adverse event reports."""

__version__ = "0.1.0"
