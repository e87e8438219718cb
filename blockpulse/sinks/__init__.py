"""Distributed outputs: changelog tables with printed lines, alert and keyed tables."""
