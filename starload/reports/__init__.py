"""Reports on the star schema. Variants represent the same sales, so reports never sum across them."""
