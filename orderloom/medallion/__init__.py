"""Medallion data lake: raw files in Bronze, clean orders in Silver, a validated sales fact and three marts in Gold."""
