"""The (month, shop, item) panel and the features computed on it."""
