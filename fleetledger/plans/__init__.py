"""Jobs: each public ``*(spark, root)`` function reads the landed tables under ``root``
and returns the DataFrame of one report, extract or check."""
