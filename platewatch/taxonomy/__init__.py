"""Recall reasons, product types and severity scores, standardized across sources."""
