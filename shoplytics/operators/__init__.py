"""Reports and transformations over the shop's DataFrames."""
