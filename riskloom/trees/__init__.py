"""Loading, scoring and explaining boosted-tree models stored as node tables."""
