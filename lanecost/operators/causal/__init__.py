"""Difference-in-differences analysis of the effect of free shipping on item prices."""
