"""Models that impute values missing from the source feeds. Each is fitted only on rows whose `split` is 'train'."""
