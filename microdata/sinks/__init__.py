"""Writers: the year-partitioned clean store, per-year CSV exports, result tables."""
