"""DataFrame -> DataFrame building blocks: parsing, ranking, histograms,
labels, model scoring and time-series indicators."""
