"""Reading and writing the shop's tables, feeds, collections and keyed tables."""
