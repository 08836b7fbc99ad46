"""WARC archives with one gzip member per record: a deduplicating writer and a splittable reader."""
