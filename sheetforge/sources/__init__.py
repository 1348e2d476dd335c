"""Delivery tables, the manifest and decoded workbook grids."""
