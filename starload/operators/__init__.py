"""DataFrame transformations shared by the loads, checks and reports."""
