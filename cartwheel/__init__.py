"""Behaviour analytics for an online shop's click stream, built on Spark DataFrames."""
