"""Query plan utilities that keep jobs fast on large and skewed data. Independent of post and campaign logic."""
