"""HTML main content extraction: boosted trees score DOM nodes, and a tree decoder selects them."""
