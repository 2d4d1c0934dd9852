"""The gold layer: five dimension tables, five fact tables and two views."""
