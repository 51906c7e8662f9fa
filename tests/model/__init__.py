"""Brute-force Python reference model. Processes messages sequentially and shares no library code."""
