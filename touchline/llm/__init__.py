"""Training-data preparation over text corpora: filtering, deduplication, mixing, extraction and scans."""
