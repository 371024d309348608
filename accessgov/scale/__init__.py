"""Skew-tolerant joins, windows and graph traversals for data where one hot key can hold a third of all rows."""
