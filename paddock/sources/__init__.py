"""Readers for the raw landing feeds."""

from paddock.sources.feeds import RAW_FEEDS, read_feed, read_feeds
from paddock.sources.jsonl import land_feed, scan_jsonl_gz

__all__ = ["RAW_FEEDS", "land_feed", "read_feed", "read_feeds", "scan_jsonl_gz"]
