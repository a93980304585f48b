"""Spark jobs for an online shop's order, delivery, support, inventory and loyalty feeds.

Operators are functions from DataFrames to DataFrames (``storeline.operators``); jobs read the raw feed
tables from a folder, wire the operators together and publish marts (``storeline.plans``); streaming
variants keep the same marts current as files and events arrive (``storeline.streaming``).
"""

__version__ = "0.1.0"
